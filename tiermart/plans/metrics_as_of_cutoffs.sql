-- The mart's totals with only orders dated before each cut-off.
WITH cutoffs(cutoff) AS (
    VALUES (DATE '1994-01-01'), (DATE '1995-01-01'), (DATE '1996-01-01'),
           (DATE '1997-01-01'), (DATE '1998-01-01'), (DATE '1998-08-03')
),
counts AS (
    SELECT l_orderkey, COUNT(l_linenumber) AS num_lineitems FROM order_lines GROUP BY l_orderkey
),
wide AS (
    SELECT k.cutoff, o.o_custkey AS customer_key, c.c_name AS customer_name, o.o_totalprice AS totalprice,
           n.num_lineitems
    FROM cutoffs k
    JOIN purchase_orders o ON o.o_orderdate < k.cutoff
    LEFT JOIN buyers c ON c.c_custkey = o.o_custkey
    LEFT JOIN counts n ON n.l_orderkey = o.o_orderkey
),
marts AS (
    SELECT cutoff, customer_key, customer_name,
           CAST(SUM(totalprice) AS DOUBLE) / NULLIF(COUNT(totalprice), 0) AS avg_order_value,
           CAST(SUM(num_lineitems) AS DOUBLE) / NULLIF(COUNT(num_lineitems), 0) AS avg_num_items_per_order
    FROM wide
    GROUP BY cutoff, customer_key, customer_name
)
SELECT k.cutoff,
       COUNT(m.cutoff) AS customers,
       CAST(COALESCE(SUM(m.avg_num_items_per_order), 0) AS DOUBLE) AS sum_avg_num_items_per_order,
       CAST(COALESCE(SUM(m.avg_order_value), 0) AS DOUBLE) AS sum_avg_order_value,
       CAST(COALESCE(SUM(CAST(trunc(m.avg_order_value) AS BIGINT)), 0) AS BIGINT) AS sum_avg_order_value_truncated
FROM cutoffs k
LEFT JOIN marts m ON m.cutoff = k.cutoff
GROUP BY k.cutoff
