-- Shared condition: fact f lies in envelope e.
(e.met IS NULL OR list_contains(e.met, f.met)) AND (e.cud IS NULL OR list_contains(e.cud, f.cud))
AND (e.bas IS NULL OR list_contains(e.bas, f.bas)) AND (e.cps IS NULL OR list_contains(e.cps, f.cps))
AND (e.rcp IS NULL OR list_contains(e.rcp, f.rcp)) AND (e.rpr IS NULL OR list_contains(e.rpr, f.rpr))
AND (e.mcb IS NULL OR list_contains(e.mcb, f.mcb)) AND (e.cls IS NULL OR list_contains(e.cls, f.cls))
AND (e.cpz IS NULL OR list_contains(e.cpz, f.cpz)) AND (e.ifp IS NULL OR list_contains(e.ifp, f.ifp))
AND (e.mbc IS NULL OR list_contains(e.mbc, f.mbc)) AND (e.mca IS NULL OR list_contains(e.mca, f.mca))
AND (e.mce IS NULL OR list_contains(e.mce, f.mce)) AND (e.mcg IS NULL OR list_contains(e.mcg, f.mcg))
AND (e.mcj IS NULL OR list_contains(e.mcj, f.mcj)) AND (e.mcq IS NULL OR list_contains(e.mcq, f.mcq))
AND (e.mcy IS NULL OR list_contains(e.mcy, f.mcy)) AND (e.mpt IS NULL OR list_contains(e.mpt, f.mpt))
