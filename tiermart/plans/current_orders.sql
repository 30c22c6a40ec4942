-- Current order state: per order key the latest ingested version, ties to the greatest remaining columns.
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY o_orderkey
        ORDER BY o_ingested_at DESC, o_custkey DESC NULLS LAST, o_orderstatus DESC NULLS LAST,
                 o_totalprice DESC NULLS LAST, o_orderdate DESC NULLS LAST, o_orderpriority DESC NULLS LAST,
                 o_clerk DESC NULLS LAST, o_shippriority DESC NULLS LAST, o_comment DESC NULLS LAST) AS rn
    FROM purchase_orders
)
SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_orderstatus AS orderstatus,
       o_totalprice AS totalprice, o_orderdate AS orderdate, o_orderpriority AS orderpriority,
       o_clerk AS clerk, o_shippriority AS shippriority, o_comment AS comment, o_ingested_at AS ingested_at
FROM ranked WHERE rn = 1
