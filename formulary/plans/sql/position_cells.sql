-- Distinct facts summed by date, bank and all dimensions.
SELECT reporting_date, bank, met, cud, bas, cps, rcp, rpr, mcb, cls, cpz, ifp, mbc, mca, mce, mcg, mcj, mcq, mcy, mpt,
       CAST(sum(position) AS DECIMAL(38, 2)) AS cell_total, count(*) AS fact_count
FROM (SELECT DISTINCT * FROM positions WHERE reporting_date IS NOT NULL)
GROUP BY ALL
