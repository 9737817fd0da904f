-- Envelope sums on the date over member banks, for summation aggregates naming groups.
WITH {catalog_status}, {envelopes},
f AS (SELECT DISTINCT * FROM positions WHERE reporting_date = DATE '{reporting_date}')
SELECT s.aggregate_name, DATE '{reporting_date}' AS reporting_date,
       CASE WHEN s.status IN ('ok', 'partial') THEN
         (SELECT CAST(sum(f.position) AS DECIMAL(38, 2)) FROM f, env e
          WHERE e.aggregate_name = s.aggregate_name AND {envelope_match}
            AND f.bank IN (SELECT bank FROM bank_members WHERE list_contains(s.bank_groups, bank_group)))
       END AS aggregate_result,
       s.status
FROM status s
WHERE (len(s.ops) = 0 OR s.ops = ['+']) AND len(s.bank_groups) > 0
