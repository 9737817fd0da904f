-- Facts per bank and date over the full grid of reporting banks and dates.
WITH f AS (SELECT DISTINCT position_id, bank, reporting_date, position FROM positions),
     banks AS (SELECT DISTINCT bank FROM f WHERE bank IS NOT NULL),
     dates AS (SELECT DISTINCT reporting_date FROM f WHERE reporting_date IS NOT NULL)
SELECT b.bank, d.reporting_date,
       (SELECT count(*) FROM f WHERE f.bank = b.bank AND f.reporting_date = d.reporting_date) AS fact_count,
       (SELECT CAST(sum(position) AS DECIMAL(38, 2)) FROM f WHERE f.bank = b.bank AND f.reporting_date = d.reporting_date) AS total_position
FROM banks b, dates d
