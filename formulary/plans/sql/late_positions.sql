-- Facts received after the start of the day 60 days after their reporting date.
SELECT position_id, bank, reporting_date, received_at,
       CAST(CAST(received_at AS DATE) - reporting_date AS INTEGER) AS days_late
FROM (SELECT DISTINCT * FROM positions WHERE reporting_date IS NOT NULL)
WHERE received_at > CAST(reporting_date + INTERVAL 60 DAY AS TIMESTAMPTZ)
