-- Dimension values of facts that no mapping row holds in that dimension.
WITH f AS (SELECT DISTINCT * FROM positions),
     fm AS (UNPIVOT (SELECT position_id, met, cud, bas, cps, rcp, rpr, mcb, cls, cpz, ifp, mbc, mca, mce, mcg, mcj, mcq, mcy, mpt FROM f)
            ON met, cud, bas, cps, rcp, rpr, mcb, cls, cpz, ifp, mbc, mca, mce, mcg, mcj, mcq, mcy, mpt INTO NAME dimension VALUE member),
     mm AS (UNPIVOT (SELECT met, cud, bas, cps, rcp, rpr, mcb, cls, cpz, ifp, mbc, mca, mce, mcg, mcj, mcq, mcy, mpt FROM box_mapping)
            ON met, cud, bas, cps, rcp, rpr, mcb, cls, cpz, ifp, mbc, mca, mce, mcg, mcj, mcq, mcy, mpt INTO NAME dimension VALUE member)
SELECT dimension, member, count(*) AS fact_count
FROM fm
WHERE member IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM mm WHERE mm.dimension = fm.dimension AND mm.member = fm.member)
GROUP BY dimension, member
