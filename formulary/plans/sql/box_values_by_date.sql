-- Each box's value and fact count on every date it selects facts.
WITH f AS (SELECT DISTINCT * FROM positions WHERE reporting_date IS NOT NULL),
     pairs AS (SELECT DISTINCT m.box_code, f.position_id, f.reporting_date, f.position FROM f JOIN box_mapping m ON {box_match})
SELECT box_code, reporting_date, CAST(sum(position) AS DECIMAL(38, 2)) AS box_value, count(*) AS fact_count
FROM pairs GROUP BY box_code, reporting_date
