-- Shared CTEs: latest definitions, their profile and resolution status.
latest AS (
  SELECT * FROM equation_catalog c
  WHERE aggregate_name IS NOT NULL
    AND seq = (SELECT max(seq) FROM equation_catalog d WHERE d.aggregate_name = c.aggregate_name)
),
prof AS (
  SELECT aggregate_name, seq, equation, description, frequency,
         coalesce(list_transform(list_filter(regexp_extract_all(equation, '\[([^\]]+)\]', 1), lambda r: starts_with(r, 'BX.')), lambda r: substr(r, 4)), []::VARCHAR[]) AS box_codes,
         coalesce(list_sort(list_distinct(list_transform(list_filter(regexp_extract_all(equation, '\[([^\]]+)\]', 1), lambda r: starts_with(r, 'B.')), lambda r: substr(r, 3)))), []::VARCHAR[]) AS bank_groups,
         coalesce(list_sort(list_distinct(regexp_extract_all(equation, '[-+*/]'))), []::VARCHAR[]) AS ops,
         coalesce(contains(equation, 'flow') OR contains(equation, 'BTFLOW') OR contains(equation, 'BNFLOW'), false) AS flow,
         coalesce(regexp_full_match(
           array_to_string(list_transform(
             regexp_extract_all(equation, '(?:\[B\.[^\]]+\])?\[BX\.[^\]]+\][A-Za-z]*|\([^()]*\)|[0-9]+(?:\.[0-9]+)?|[A-Za-z_][A-Za-z0-9_]*|\S'),
             lambda t: CASE
               WHEN regexp_full_match(t, '(?:\[B\.[^\]]+\])?\[BX\.[^\]]+\][A-Za-z]*') THEN 'B'
               WHEN starts_with(t, '(') AND ends_with(t, ')') AND length(t) > 1 THEN
                 CASE WHEN regexp_full_match(t, '\(\s*[-+]?\s*(?:\[B\.[^\]]+\])?\[BX\.[^\]]+\][A-Za-z]*(?:\s*[-+]\s*(?:\[B\.[^\]]+\])?\[BX\.[^\]]+\][A-Za-z]*)*\s*\)') THEN 'P' ELSE 'X' END
               WHEN regexp_full_match(t, '[0-9]+(\.[0-9]+)?') THEN 'C'
               WHEN t IN ('+', '-', '*', '/') THEN t
               ELSE 'X' END), ''),
           '[-+]?[BCP](?:[*/][BCP])*(?:[-+][BCP](?:[*/][BCP])*)*'), false) AS supported
  FROM latest
),
codes AS (SELECT DISTINCT aggregate_name, unnest(box_codes) AS box_code FROM prof),
miss AS (
  SELECT aggregate_name, list_sort(list(box_code)) AS missing
  FROM codes WHERE box_code NOT IN (SELECT box_code FROM box_mapping) GROUP BY aggregate_name
),
status AS (
  SELECT p.*, coalesce(m.missing, []::VARCHAR[]) AS missing_boxes, len(list_distinct(p.box_codes)) AS box_count,
         CASE WHEN len(list_distinct(p.box_codes)) = 0 THEN 'empty'
              WHEN p.flow THEN 'flow'
              WHEN NOT p.supported THEN 'unsupported'
              WHEN len(coalesce(m.missing, []::VARCHAR[])) = len(list_distinct(p.box_codes)) THEN 'unmapped'
              WHEN len(coalesce(m.missing, []::VARCHAR[])) > 0 THEN 'partial'
              ELSE 'ok' END AS status
  FROM prof p LEFT JOIN miss m USING (aggregate_name)
)
