-- Every delivered version of an order with the period in which it was the current one.
WITH versions AS (
    SELECT * FROM purchase_orders
    QUALIFY ROW_NUMBER() OVER (PARTITION BY o_orderkey, o_ingested_at ORDER BY o_custkey DESC NULLS LAST, o_orderstatus DESC NULLS LAST,
        o_totalprice DESC NULLS LAST, o_orderdate DESC NULLS LAST, o_orderpriority DESC NULLS LAST,
        o_clerk DESC NULLS LAST, o_shippriority DESC NULLS LAST, o_comment DESC NULLS LAST) = 1
),
dated AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY o_orderkey ORDER BY o_ingested_at) AS version,
           LEAD(o_ingested_at) OVER (PARTITION BY o_orderkey ORDER BY o_ingested_at) AS valid_to
    FROM versions
)
SELECT o_orderkey AS order_key, version, o_custkey AS customer_key, o_orderstatus AS orderstatus, o_totalprice AS totalprice,
       o_orderdate AS orderdate, o_orderpriority AS orderpriority, o_clerk AS clerk, o_shippriority AS shippriority,
       o_comment AS comment, o_ingested_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM dated
