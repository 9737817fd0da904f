-- Values of formulas whose groups nest or hold constants and products.
-- Depth and balance come from a running count over the symbols; the value
-- from one left-to-right reduce that keeps a stack of open groups.
WITH {catalog_status},
cand AS (
  SELECT aggregate_name, equation, regexp_replace(equation, '\s+', '', 'g') AS eq
  FROM status
  WHERE status = 'unsupported' AND len(missing_boxes) = 0 AND NOT flow
),
tok AS (
  SELECT aggregate_name, eq,
         regexp_extract_all(eq, '(?:\[B\.[^\]]+\])?\[BX\.[^\]]+\][A-Za-z]*|[0-9]+(?:\.[0-9]+)?|[-+*/()]') AS toks
  FROM cand
),
shaped AS (
  SELECT * FROM tok
  WHERE array_to_string(toks, '') = eq
    AND regexp_full_match(
      array_to_string(list_transform(toks, lambda t: CASE WHEN t IN ('+', '-') THEN 's' WHEN t IN ('*', '/') THEN 'o'
                                                       WHEN t = '(' THEN 'L' WHEN t = ')' THEN 'R' ELSE 'V' END), ''),
      's?(?:Ls?)*V(?:R*[so]s?(?:Ls?)*V)*R*')
),
sym AS (SELECT aggregate_name, unnest(toks) AS token, generate_subscripts(toks, 1) AS i FROM shaped),
depths AS (
  SELECT aggregate_name, i, token,
         sum(CASE WHEN token = '(' THEN 1 WHEN token = ')' THEN -1 ELSE 0 END)
           OVER (PARTITION BY aggregate_name ORDER BY i) AS d
  FROM sym
),
balanced AS (
  SELECT aggregate_name, max(d) AS depth
  FROM depths GROUP BY aggregate_name
  HAVING min(d) >= 0 AND arg_max(d, i) = 0
),
f AS (SELECT DISTINCT * FROM positions WHERE reporting_date = DATE '{reporting_date}'),
valued AS (
  SELECT s.aggregate_name, s.i,
         CASE WHEN s.token IN ('+', '-', '*', '/', '(', ')') THEN s.token ELSE 'v' END AS symbol,
         CASE
           WHEN starts_with(s.token, '[') THEN
             (SELECT coalesce(sum(f.position), 0)::DOUBLE FROM f
              WHERE EXISTS (SELECT 1 FROM box_mapping m
                            WHERE m.box_code = regexp_extract(s.token, '\[BX\.([^\]]+)\]', 1) AND {box_match})
                AND (nullif(regexp_extract(s.token, '^\[B\.([^\]]+)\]', 1), '') IS NULL
                     OR f.bank IN (SELECT bank FROM bank_members b
                                   WHERE b.bank_group = regexp_extract(s.token, '^\[B\.([^\]]+)\]', 1))))
           WHEN regexp_full_match(s.token, '[0-9]+(\.[0-9]+)?') THEN s.token::DOUBLE
         END AS value
  FROM sym s JOIN balanced USING (aggregate_name)
),
lists AS (
  SELECT aggregate_name, list({'symbol': symbol, 'value': value} ORDER BY i) AS syms
  FROM valued GROUP BY aggregate_name
),
folded AS (
  SELECT aggregate_name,
    list_reduce(syms, lambda st, x:
      CASE
        WHEN x.symbol = 'v' THEN list_concat(st[1:len(st) - 1], [{
          's': st[len(st)].s,
          'p': CASE WHEN st[len(st)].op = '/' THEN (CASE WHEN x.value = 0 THEN NULL ELSE st[len(st)].p / x.value END)
                    ELSE st[len(st)].p * x.value END,
          'sg': st[len(st)].sg, 'op': '*', 'has': true}])
        WHEN x.symbol IN ('+', '-') AND st[len(st)].has THEN list_concat(st[1:len(st) - 1], [{
          's': st[len(st)].s + st[len(st)].sg * st[len(st)].p, 'p': 1.0::DOUBLE,
          'sg': CASE WHEN x.symbol = '-' THEN -1.0 ELSE 1.0 END::DOUBLE, 'op': '*', 'has': false}])
        WHEN x.symbol IN ('+', '-') THEN list_concat(st[1:len(st) - 1], [{
          's': st[len(st)].s, 'p': st[len(st)].p,
          'sg': st[len(st)].sg * CASE WHEN x.symbol = '-' THEN -1.0 ELSE 1.0 END, 'op': st[len(st)].op, 'has': false}])
        WHEN x.symbol IN ('*', '/') THEN list_concat(st[1:len(st) - 1], [{
          's': st[len(st)].s, 'p': st[len(st)].p, 'sg': st[len(st)].sg, 'op': x.symbol, 'has': false}])
        WHEN x.symbol = '(' THEN list_concat(st, [{
          's': 0.0::DOUBLE, 'p': 1.0::DOUBLE, 'sg': 1.0::DOUBLE, 'op': '*', 'has': false}])
        ELSE list_concat(st[1:len(st) - 2], [{
          's': st[len(st) - 1].s,
          'p': CASE WHEN st[len(st) - 1].op = '/' THEN
                 (CASE WHEN st[len(st)].s + st[len(st)].sg * st[len(st)].p = 0 THEN NULL
                       ELSE st[len(st) - 1].p / (st[len(st)].s + st[len(st)].sg * st[len(st)].p) END)
               ELSE st[len(st) - 1].p * (st[len(st)].s + st[len(st)].sg * st[len(st)].p) END,
          'sg': st[len(st) - 1].sg, 'op': '*', 'has': true}])
      END,
      [{'s': 0.0::DOUBLE, 'p': 1.0::DOUBLE, 'sg': 1.0::DOUBLE, 'op': '*', 'has': false}]) AS st
  FROM lists
)
SELECT b.aggregate_name, DATE '{reporting_date}' AS reporting_date,
       (fo.st[1].s + fo.st[1].sg * fo.st[1].p)::DOUBLE AS aggregate_result,
       b.depth::INTEGER AS depth
FROM balanced b JOIN folded fo USING (aggregate_name)
