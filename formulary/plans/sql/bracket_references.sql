-- Every bracketed reference, numbered from 0 within its line.
SELECT seq, CAST(pos - 1 AS INTEGER) AS pos, reference
FROM (
  SELECT seq, unnest(refs) AS reference, generate_subscripts(refs, 1) AS pos
  FROM (SELECT seq, regexp_extract_all(equation, '\[([^\]]+)\]', 1) AS refs FROM equation_catalog WHERE equation IS NOT NULL)
)
