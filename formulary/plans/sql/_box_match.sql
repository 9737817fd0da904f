-- Shared condition: mapping row m selects fact f.
(m.met IS NULL OR m.met = f.met) AND (m.cud IS NULL OR m.cud = f.cud) AND (m.bas IS NULL OR m.bas = f.bas)
AND (m.cps IS NULL OR m.cps = f.cps) AND (m.rcp IS NULL OR m.rcp = f.rcp) AND (m.rpr IS NULL OR m.rpr = f.rpr)
AND (m.mcb IS NULL OR m.mcb = f.mcb) AND (m.cls IS NULL OR m.cls = f.cls) AND (m.cpz IS NULL OR m.cpz = f.cpz)
AND (m.ifp IS NULL OR m.ifp = f.ifp) AND (m.mbc IS NULL OR m.mbc = f.mbc) AND (m.mca IS NULL OR m.mca = f.mca)
AND (m.mce IS NULL OR m.mce = f.mce) AND (m.mcg IS NULL OR m.mcg = f.mcg) AND (m.mcj IS NULL OR m.mcj = f.mcj)
AND (m.mcq IS NULL OR m.mcq = f.mcq) AND (m.mcy IS NULL OR m.mcy = f.mcy) AND (m.mpt IS NULL OR m.mpt = f.mpt)
