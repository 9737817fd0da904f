-- Shared CTEs (after catalog_status): resolved rows and envelopes.
resolved AS (
  SELECT DISTINCT c.aggregate_name, m.box_code, m.table_code, m.row_code, m.column_code,
         m.met, m.cud, m.bas, m.cps, m.rcp, m.rpr, m.mcb, m.cls, m.cpz, m.ifp, m.mbc, m.mca, m.mce, m.mcg, m.mcj, m.mcq, m.mcy, m.mpt
  FROM codes c JOIN box_mapping m ON m.box_code = c.box_code
),
env AS (
  SELECT aggregate_name,
    CASE WHEN count(met) = count(*) THEN list_sort(list(DISTINCT met)) END AS met,
    CASE WHEN count(cud) = count(*) THEN list_sort(list(DISTINCT cud)) END AS cud,
    CASE WHEN count(bas) = count(*) THEN list_sort(list(DISTINCT bas)) END AS bas,
    CASE WHEN count(cps) = count(*) THEN list_sort(list(DISTINCT cps)) END AS cps,
    CASE WHEN count(rcp) = count(*) THEN list_sort(list(DISTINCT rcp)) END AS rcp,
    CASE WHEN count(rpr) = count(*) THEN list_sort(list(DISTINCT rpr)) END AS rpr,
    CASE WHEN count(mcb) = count(*) THEN list_sort(list(DISTINCT mcb)) END AS mcb,
    CASE WHEN count(cls) = count(*) THEN list_sort(list(DISTINCT cls)) END AS cls,
    CASE WHEN count(cpz) = count(*) THEN list_sort(list(DISTINCT cpz)) END AS cpz,
    CASE WHEN count(ifp) = count(*) THEN list_sort(list(DISTINCT ifp)) END AS ifp,
    CASE WHEN count(mbc) = count(*) THEN list_sort(list(DISTINCT mbc)) END AS mbc,
    CASE WHEN count(mca) = count(*) THEN list_sort(list(DISTINCT mca)) END AS mca,
    CASE WHEN count(mce) = count(*) THEN list_sort(list(DISTINCT mce)) END AS mce,
    CASE WHEN count(mcg) = count(*) THEN list_sort(list(DISTINCT mcg)) END AS mcg,
    CASE WHEN count(mcj) = count(*) THEN list_sort(list(DISTINCT mcj)) END AS mcj,
    CASE WHEN count(mcq) = count(*) THEN list_sort(list(DISTINCT mcq)) END AS mcq,
    CASE WHEN count(mcy) = count(*) THEN list_sort(list(DISTINCT mcy)) END AS mcy,
    CASE WHEN count(mpt) = count(*) THEN list_sort(list(DISTINCT mpt)) END AS mpt
  FROM resolved GROUP BY aggregate_name
)
