-- Facts without bank, date or position, with the first reason that applies.
SELECT position_id,
       CASE WHEN bank IS NULL THEN 'no_bank' WHEN reporting_date IS NULL THEN 'no_date' ELSE 'no_position' END AS reason,
       bank, reporting_date, position, received_at
FROM (SELECT DISTINCT * FROM positions)
WHERE bank IS NULL OR reporting_date IS NULL OR position IS NULL
