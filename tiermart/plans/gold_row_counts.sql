-- Rows written per gold one-big-table.
SELECT 'wide_orders' AS table_name, COUNT(*) AS row_count
FROM purchase_orders o LEFT JOIN buyers c ON c.c_custkey = o.o_custkey
UNION ALL SELECT 'wide_lineitem', COUNT(*) FROM order_lines
