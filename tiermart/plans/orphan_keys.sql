-- Rows behind each referential gap that changes the mart.
SELECT 'orders_null_customer' AS issue, COUNT(*) AS row_count FROM purchase_orders WHERE o_custkey IS NULL
UNION ALL
SELECT 'orders_unknown_customer', COUNT(*) FROM purchase_orders o
WHERE o.o_custkey IS NOT NULL AND NOT EXISTS (SELECT 1 FROM buyers c WHERE c.c_custkey = o.o_custkey)
UNION ALL
SELECT 'orders_without_lines', COUNT(*) FROM purchase_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.l_orderkey = o.o_orderkey)
UNION ALL
SELECT 'lines_without_order', COUNT(*) FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.o_orderkey = l.l_orderkey)
UNION ALL
SELECT 'customers_without_orders', COUNT(*) FROM buyers c
WHERE NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.o_custkey = c.c_custkey)
UNION ALL
SELECT 'customers_without_nation', COUNT(*) FROM buyers c
WHERE NOT EXISTS (SELECT 1 FROM nation_ref n WHERE n.n_nationkey = c.c_nationkey)
