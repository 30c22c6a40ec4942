-- Current line state per (order key, line number); unnumbered lines kept once each.
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY l_orderkey, l_linenumber
        ORDER BY l_ingested_at DESC, l_partkey DESC NULLS LAST, l_suppkey DESC NULLS LAST, l_quantity DESC NULLS LAST, l_extendedprice DESC NULLS LAST, l_discount DESC NULLS LAST, l_tax DESC NULLS LAST, l_returnflag DESC NULLS LAST, l_linestatus DESC NULLS LAST, l_shipdate DESC NULLS LAST, l_commitdate DESC NULLS LAST, l_receiptdate DESC NULLS LAST, l_shipinstruct DESC NULLS LAST, l_shipmode DESC NULLS LAST, l_comment DESC NULLS LAST) AS rn
    FROM order_lines
    WHERE l_linenumber IS NOT NULL
),
current AS (
    SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
    UNION ALL
    SELECT DISTINCT * FROM order_lines WHERE l_linenumber IS NULL
)
SELECT l_orderkey AS order_key, l_partkey AS partkey, l_suppkey AS suppkey, l_linenumber AS linenumber,
       l_quantity AS quantity, l_extendedprice AS extendedprice, l_discount AS discount, l_tax AS tax,
       l_returnflag AS returnflag, l_linestatus AS linestatus, l_shipdate AS shipdate,
       l_commitdate AS commitdate, l_receiptdate AS receiptdate, l_shipinstruct AS shipinstruct,
       l_shipmode AS shipmode, l_comment AS comment, l_ingested_at AS ingested_at
FROM current
