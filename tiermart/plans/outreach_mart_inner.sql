-- The mart's inner-join form: inner joins of orders, line counts (all rows) and buyers.
WITH item_counts AS (
    SELECT l_orderkey, COUNT(*) AS item_count FROM order_lines GROUP BY l_orderkey
),
pairs AS (
    SELECT c.c_custkey, c.c_name, o.o_totalprice, i.item_count
    FROM purchase_orders o
    JOIN item_counts i ON i.l_orderkey = o.o_orderkey
    JOIN buyers c ON c.c_custkey = o.o_custkey
)
SELECT c_custkey AS customer_key, c_name AS customer_name,
       MIN(o_totalprice) AS min_order_value,
       MAX(o_totalprice) AS max_order_value,
       CAST(SUM(o_totalprice) AS DOUBLE) / NULLIF(COUNT(o_totalprice), 0) AS avg_order_value,
       CAST(SUM(item_count) AS DOUBLE) / COUNT(*) AS avg_num_items_per_order
FROM pairs
GROUP BY c_custkey, c_name
