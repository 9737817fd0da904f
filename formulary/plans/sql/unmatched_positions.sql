-- Facts no mapping row selects.
WITH f AS (SELECT DISTINCT * FROM positions)
SELECT position_id, bank, reporting_date FROM f
WHERE NOT EXISTS (SELECT 1 FROM box_mapping m WHERE {box_match})
