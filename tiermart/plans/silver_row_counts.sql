-- Rows written per silver table.
SELECT 'dim_customer' AS table_name, COUNT(*) AS row_count FROM buyers
UNION ALL SELECT 'fct_orders', COUNT(*) FROM purchase_orders
UNION ALL SELECT 'fct_lineitem', COUNT(*) FROM order_lines
