-- Banks listed under two or more distinct groups.
SELECT bank, list_sort(list(DISTINCT bank_group)) AS bank_groups, CAST(count(DISTINCT bank_group) AS INTEGER) AS group_count
FROM bank_members GROUP BY bank HAVING count(DISTINCT bank_group) >= 2
