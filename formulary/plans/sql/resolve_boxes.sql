-- Distinct mapping rows (dps ignored) of each latest aggregate's boxes.
WITH {catalog_status}
SELECT DISTINCT c.aggregate_name, m.box_code, m.table_code, m.row_code, m.column_code,
       m.met, m.cud, m.bas, m.cps, m.rcp, m.rpr, m.mcb, m.cls, m.cpz, m.ifp, m.mbc, m.mca, m.mce, m.mcg, m.mcj, m.mcq, m.mcy, m.mpt
FROM codes c JOIN box_mapping m ON m.box_code = c.box_code
