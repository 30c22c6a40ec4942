-- Mart rows with a null customer key.
WITH mart AS (
    WITH counts AS (
        SELECT l_orderkey, COUNT(l_linenumber) AS num_lineitems FROM order_lines GROUP BY l_orderkey
    ),
    wide AS (
        SELECT o.o_custkey AS customer_key, c.c_name AS customer_name, o.o_totalprice AS totalprice,
               n.num_lineitems
        FROM purchase_orders o
        LEFT JOIN buyers c ON c.c_custkey = o.o_custkey
        LEFT JOIN counts n ON n.l_orderkey = o.o_orderkey
    )
    SELECT customer_key, customer_name,
           MIN(totalprice) AS min_order_value,
           MAX(totalprice) AS max_order_value,
           CAST(SUM(totalprice) AS DOUBLE) / NULLIF(COUNT(totalprice), 0) AS avg_order_value,
           CAST(SUM(num_lineitems) AS DOUBLE) / NULLIF(COUNT(num_lineitems), 0) AS avg_num_items_per_order
    FROM wide
    GROUP BY customer_key, customer_name
)
SELECT 'not_null' AS check_name, 'customer_key' AS subject,
       CAST(COUNT(*) FILTER (WHERE customer_key IS NULL) AS DOUBLE) AS observed,
       CAST(0 AS DOUBLE) AS threshold,
       COUNT(*) FILTER (WHERE customer_key IS NULL) = 0 AS passed
FROM mart
