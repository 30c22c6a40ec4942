-- Per supplier, runs of days with the same number and value of current lines under way,
-- counted day by day.
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY l_orderkey, l_linenumber
        ORDER BY l_ingested_at DESC, l_partkey DESC NULLS LAST, l_suppkey DESC NULLS LAST, l_quantity DESC NULLS LAST, l_extendedprice DESC NULLS LAST, l_discount DESC NULLS LAST, l_tax DESC NULLS LAST, l_returnflag DESC NULLS LAST, l_linestatus DESC NULLS LAST, l_shipdate DESC NULLS LAST, l_commitdate DESC NULLS LAST, l_receiptdate DESC NULLS LAST, l_shipinstruct DESC NULLS LAST, l_shipmode DESC NULLS LAST, l_comment DESC NULLS LAST) AS rn
    FROM order_lines
    WHERE l_linenumber IS NOT NULL
),
current_lines AS (
    SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
    UNION ALL
    SELECT DISTINCT * FROM order_lines WHERE l_linenumber IS NULL
),
days AS (
    SELECT l_suppkey, l_extendedprice, CAST(unnest(generate_series(l_shipdate, l_receiptdate - 1, INTERVAL 1 DAY)) AS DATE) AS day
    FROM current_lines
    WHERE l_receiptdate > l_shipdate
),
daily AS (
    SELECT l_suppkey, day, count(*) AS n, coalesce(sum(l_extendedprice), 0) AS value
    FROM days
    GROUP BY ALL
),
grouped AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY l_suppkey, n, value ORDER BY day) AS INTEGER) AS run
    FROM daily
)
SELECT l_suppkey AS supplier_key, min(day) AS first_day, max(day) AS last_day, n AS lines_in_transit, value AS value_in_transit
FROM grouped
GROUP BY l_suppkey, n, value, run
