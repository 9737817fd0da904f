-- Boxes with repeated rows, more than one distinct row, or an all-NULL row.
WITH r AS (
  SELECT box_code, table_code, row_code, column_code, met, cud, bas, cps, rcp, rpr, mcb, cls, cpz, ifp, mbc, mca, mce, mcg, mcj, mcq, mcy, mpt,
         count(*) AS copies,
         max(CASE WHEN coalesce(met, cud, bas, cps, rcp, rpr, mcb, cls, cpz, ifp, mbc, mca, mce, mcg, mcj, mcq, mcy, mpt) IS NULL THEN 1 ELSE 0 END) AS empty
  FROM box_mapping GROUP BY ALL
), b AS (
  SELECT box_code, sum(copies) AS row_count, max(copies) AS max_copies, count(*) AS distinct_rows, max(empty) AS any_empty
  FROM r GROUP BY box_code
)
SELECT box_code, 'duplicate_rows' AS problem, CAST(row_count AS BIGINT) AS row_count FROM b WHERE max_copies > 1
UNION ALL
SELECT box_code, 'conflicting_rows', CAST(row_count AS BIGINT) FROM b WHERE distinct_rows > 1
UNION ALL
SELECT box_code, 'no_dimension', CAST(row_count AS BIGINT) FROM b WHERE any_empty = 1
