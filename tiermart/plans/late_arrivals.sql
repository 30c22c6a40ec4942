-- Per order year: rows, rows ingested more than 48 hours after midnight UTC of the order date, worst delay.
WITH d AS (
    SELECT CAST(year(o_orderdate) AS INTEGER) AS order_year,
           (epoch(o_ingested_at) - epoch(CAST(o_orderdate AS TIMESTAMP))) / 3600.0 AS delay
    FROM purchase_orders
    WHERE o_orderdate IS NOT NULL AND o_ingested_at IS NOT NULL
)
SELECT order_year, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE delay > 48) AS late_rows,
       CAST(MAX(delay) AS DOUBLE) AS max_delay_hours
FROM d
GROUP BY order_year
