-- Latest definitions whose operators are none or exactly '+'.
WITH {catalog_status}
SELECT aggregate_name, seq, equation AS original_equation, ops AS operators, box_codes, bank_groups,
       CASE WHEN len(ops) = 1 THEN 'summation' ELSE 'single box code Aggregate' END AS execution_order
FROM status WHERE len(ops) = 0 OR ops = ['+']
