-- Each line item with the order version that was current when it arrived.
WITH versions AS (
    SELECT * FROM purchase_orders
    QUALIFY ROW_NUMBER() OVER (PARTITION BY o_orderkey, o_ingested_at ORDER BY o_custkey DESC NULLS LAST, o_orderstatus DESC NULLS LAST,
        o_totalprice DESC NULLS LAST) = 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY o_orderkey ORDER BY o_ingested_at) AS version
    FROM versions
)
SELECT l.l_orderkey AS order_key, l.l_linenumber AS linenumber, l.l_partkey AS partkey, l.l_suppkey AS suppkey,
       l.l_ingested_at AS line_ingested_at, v.version, v.o_ingested_at AS order_ingested_at,
       v.o_custkey AS customer_key, v.o_orderstatus AS orderstatus, v.o_totalprice AS totalprice
FROM order_lines l
LEFT JOIN numbered v
       ON v.o_orderkey = l.l_orderkey AND v.o_ingested_at <= l.l_ingested_at
      AND NOT EXISTS (
          SELECT 1 FROM versions later
          WHERE later.o_orderkey = l.l_orderkey
            AND later.o_ingested_at <= l.l_ingested_at AND later.o_ingested_at > v.o_ingested_at
      )
