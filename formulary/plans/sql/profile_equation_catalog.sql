-- Latest definition per exact non-NULL name, profiled.
WITH latest AS (
  SELECT * FROM equation_catalog c
  WHERE aggregate_name IS NOT NULL
    AND seq = (SELECT max(seq) FROM equation_catalog d WHERE d.aggregate_name = c.aggregate_name)
), p AS (
  SELECT seq, aggregate_name, equation, description, frequency,
         coalesce(regexp_extract_all(equation, '\[([^\]]+)\]', 1), []::VARCHAR[]) AS refs,
         coalesce(list_sort(list_distinct(regexp_extract_all(equation, '[-+*/]'))), []::VARCHAR[]) AS ops
  FROM latest
)
SELECT aggregate_name, seq, equation AS original_equation, ops AS operators,
       list_transform(list_filter(refs, lambda r: starts_with(r, 'BX.')), lambda r: substr(r, 4)) AS box_codes,
       list_sort(list_distinct(list_transform(list_filter(refs, lambda r: starts_with(r, 'B.')), lambda r: substr(r, 3)))) AS bank_groups,
       CASE WHEN len(ops) >= 2 THEN 'see execution order'
            WHEN len(ops) = 1 AND ops[1] = '+' THEN 'summation'
            WHEN len(ops) = 1 AND ops[1] = '*' THEN 'multiplication'
            WHEN len(ops) = 1 AND ops[1] = '/' THEN 'division'
            WHEN len(ops) = 1 AND ops[1] = '-' THEN 'subtraction'
            ELSE 'single box code Aggregate' END AS execution_order,
       coalesce(list_sort(list_distinct(
           regexp_extract_all(equation, '([A-Za-z0-9_]+)\(', 1)
           || CASE WHEN contains(equation, 'flow') THEN ['flow'] ELSE []::VARCHAR[] END
           || CASE WHEN contains(equation, 'BTFLOW') OR contains(equation, 'BNFLOW') THEN ['BTFLOW'] ELSE []::VARCHAR[] END
       )), []::VARCHAR[]) AS aggfunction,
       description, frequency
FROM p
