-- Term-by-term signed sums for aggregates using only + and -.
WITH {catalog_status},
addsub AS (SELECT * FROM status WHERE len(list_filter(ops, lambda o: o NOT IN ('+', '-'))) = 0),
tok AS (
  SELECT aggregate_name,
         regexp_extract_all(equation, '(?:\[B\.[^\]]+\])?\[BX\.[^\]]+\][A-Za-z]*|\([^()]*\)|[0-9]+(?:\.[0-9]+)?|[A-Za-z_][A-Za-z0-9_]*|\S') AS toks
  FROM addsub WHERE status = 'ok'
),
t AS (SELECT aggregate_name, toks, unnest(toks) AS token, generate_subscripts(toks, 1) AS i FROM tok),
t2 AS (
  SELECT aggregate_name, token,
         coalesce(list_filter(toks[1:i - 1], lambda x: x IN ('+', '-', '*', '/'))[-1], '+') AS near_op
  FROM t
),
top_terms AS (
  SELECT aggregate_name, nullif(regexp_extract(token, '^\[B\.([^\]]+)\]', 1), '') AS bank_group,
         regexp_extract(token, '\[BX\.([^\]]+)\]', 1) AS box_code,
         CASE WHEN near_op = '-' THEN -1 ELSE 1 END AS sgn
  FROM t2 WHERE regexp_full_match(token, '(?:\[B\.[^\]]+\])?\[BX\.[^\]]+\][A-Za-z]*')
),
grp AS (
  SELECT aggregate_name, near_op,
         regexp_extract_all(token, '(?:(\S)\s*)?((?:\[B\.[^\]]+\])?\[BX\.[^\]]+\][A-Za-z]*)', 1) AS prevs,
         regexp_extract_all(token, '(?:(\S)\s*)?((?:\[B\.[^\]]+\])?\[BX\.[^\]]+\][A-Za-z]*)', 2) AS terms
  FROM t2 WHERE starts_with(token, '(') AND ends_with(token, ')') AND length(token) > 1
),
grp_terms AS (SELECT aggregate_name, near_op, unnest(prevs) AS prev, unnest(terms) AS term FROM grp),
member_terms AS (
  SELECT aggregate_name, nullif(regexp_extract(term, '^\[B\.([^\]]+)\]', 1), '') AS bank_group,
         regexp_extract(term, '\[BX\.([^\]]+)\]', 1) AS box_code,
         (CASE WHEN near_op = '-' THEN -1 ELSE 1 END) * (CASE WHEN prev = '-' THEN -1 ELSE 1 END) AS sgn
  FROM grp_terms
),
terms AS (SELECT * FROM top_terms UNION ALL SELECT * FROM member_terms),
f AS (SELECT DISTINCT * FROM positions WHERE reporting_date = DATE '{reporting_date}'),
vals AS (
  SELECT t.aggregate_name, t.sgn,
         (SELECT coalesce(sum(f.position), 0) FROM f
          WHERE EXISTS (SELECT 1 FROM box_mapping m WHERE m.box_code = t.box_code AND {box_match})
            AND (t.bank_group IS NULL OR f.bank IN (SELECT bank FROM bank_members b WHERE b.bank_group = t.bank_group))) AS v
  FROM terms t
)
SELECT s.aggregate_name, DATE '{reporting_date}' AS reporting_date,
       CASE WHEN s.status = 'ok' THEN
         CAST(coalesce((SELECT sum(sgn * v) FROM vals WHERE vals.aggregate_name = s.aggregate_name), 0) AS DECIMAL(38, 2))
       END AS aggregate_result,
       s.status
FROM addsub s
