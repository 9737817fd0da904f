-- Positions rows on the reporting date, copies included.
SELECT * FROM positions WHERE reporting_date = DATE '{reporting_date}'
