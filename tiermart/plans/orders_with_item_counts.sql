-- Wide orders with each order's line count (null when it has no lines).
WITH wide AS (
    WITH dim AS (
        SELECT c.c_custkey AS customer_key, c.c_name AS name, c.c_address AS address, c.c_nationkey AS nationkey,
               c.c_phone AS phone, c.c_acctbal AS acctbal, c.c_mktsegment AS mktsegment, c.c_comment AS comment,
               n.n_name AS nation_name, n.n_regionkey AS regionkey, n.n_comment AS nation_comment,
               r.r_name AS region_name, r.r_comment AS region_comment
        FROM buyers c
        LEFT JOIN nation_ref n ON n.n_nationkey = c.c_nationkey
        LEFT JOIN region_ref r ON r.r_regionkey = n.n_regionkey
    )
    SELECT o.o_orderkey AS order_key, o.o_custkey AS customer_key, o.o_orderstatus AS orderstatus,
           o.o_totalprice AS totalprice, o.o_orderdate AS orderdate, o.o_orderpriority AS orderpriority,
           o.o_clerk AS clerk, o.o_shippriority AS shippriority, o.o_comment AS comment,
           o.o_ingested_at AS ingested_at, d.name, d.address, d.nationkey, d.phone, d.acctbal, d.mktsegment,
           d.comment AS comment_right, d.nation_name, d.regionkey, d.nation_comment, d.region_name,
           d.region_comment
    FROM purchase_orders o
    LEFT JOIN dim d ON d.customer_key = o.o_custkey
),
counts AS (
    SELECT l_orderkey, COUNT(l_linenumber) AS num_lineitems FROM order_lines GROUP BY l_orderkey
)
SELECT wide.*, counts.num_lineitems
FROM wide
LEFT JOIN counts ON counts.l_orderkey = wide.order_key
