-- Each box with the distinct facts on the date that one of its rows selects.
WITH f AS (SELECT DISTINCT * FROM positions WHERE reporting_date = DATE '{reporting_date}')
SELECT DISTINCT m.box_code, f.position_id FROM f JOIN box_mapping m ON {box_match}
