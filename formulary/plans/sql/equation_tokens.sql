-- Typed tokens of each latest equation.
WITH latest AS (
  SELECT * FROM equation_catalog c
  WHERE aggregate_name IS NOT NULL
    AND seq = (SELECT max(seq) FROM equation_catalog d WHERE d.aggregate_name = c.aggregate_name)
), t AS (
  SELECT aggregate_name, unnest(toks) AS token, generate_subscripts(toks, 1) - 1 AS token_index
  FROM (SELECT aggregate_name,
               regexp_extract_all(equation, '(?:\[B\.[^\]]+\])?\[BX\.[^\]]+\][A-Za-z]*|\([^()]*\)|[0-9]+(?:\.[0-9]+)?|[A-Za-z_][A-Za-z0-9_]*|\S') AS toks
        FROM latest WHERE equation IS NOT NULL)
)
SELECT aggregate_name, CAST(token_index AS INTEGER) AS token_index, token,
       CASE WHEN regexp_full_match(token, '(?:\[B\.[^\]]+\])?\[BX\.[^\]]+\][A-Za-z]*') THEN 'Subquery'
            WHEN starts_with(token, '(') AND ends_with(token, ')') AND length(token) > 1 THEN 'ParenthesisExpression'
            WHEN regexp_full_match(token, '[0-9]+(\.[0-9]+)?') THEN 'Constant'
            WHEN token IN ('+', '-', '*', '/') THEN 'Operator'
            ELSE 'Other' END AS token_type,
       CASE WHEN regexp_full_match(token, '(?:\[B\.[^\]]+\])?\[BX\.[^\]]+\][A-Za-z]*')
            THEN nullif(regexp_extract(token, '^\[B\.([^\]]+)\]', 1), '') END AS bank_group,
       CASE WHEN regexp_full_match(token, '(?:\[B\.[^\]]+\])?\[BX\.[^\]]+\][A-Za-z]*')
            THEN regexp_extract(token, '\[BX\.([^\]]+)\]', 1) END AS box_code
FROM t
