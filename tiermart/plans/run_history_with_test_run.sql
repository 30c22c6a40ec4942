-- The stored history plus the recorded test run.
SELECT run_id, metadata FROM run_metadata
UNION ALL
SELECT '2099-01-01-00-00', '{"sum_avg_num_items_per_order": 6000.5, "sum_avg_order_value": 370000000}'
