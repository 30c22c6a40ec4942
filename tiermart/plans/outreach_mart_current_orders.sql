-- The mart over current order state: one version per order key.
WITH counts AS (
    SELECT l_orderkey, COUNT(l_linenumber) AS num_lineitems FROM order_lines GROUP BY l_orderkey
),
wide AS (
    SELECT o.o_custkey AS customer_key, c.c_name AS customer_name, o.o_totalprice AS totalprice,
           n.num_lineitems
    FROM (
        SELECT * FROM (
            SELECT *, ROW_NUMBER() OVER (
                PARTITION BY o_orderkey
                ORDER BY o_ingested_at DESC, o_custkey DESC NULLS LAST, o_orderstatus DESC NULLS LAST,
                         o_totalprice DESC NULLS LAST, o_orderdate DESC NULLS LAST, o_orderpriority DESC NULLS LAST,
                         o_clerk DESC NULLS LAST, o_shippriority DESC NULLS LAST, o_comment DESC NULLS LAST) AS rn
            FROM purchase_orders
        ) AS ranked WHERE rn = 1
    ) o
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
