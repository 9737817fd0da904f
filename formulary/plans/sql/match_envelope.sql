-- Summation aggregates (ok or partial) paired with the facts their envelope selects.
WITH {catalog_status}, {envelopes},
f AS (SELECT DISTINCT * FROM positions WHERE reporting_date = DATE '{reporting_date}')
SELECT s.aggregate_name, f.position_id
FROM status s JOIN env e USING (aggregate_name) JOIN f ON {envelope_match}
WHERE (len(s.ops) = 0 OR s.ops = ['+']) AND s.status IN ('ok', 'partial')
  AND (len(s.bank_groups) = 0 OR f.bank IN (SELECT bank FROM bank_members WHERE list_contains(s.bank_groups, bank_group)))
