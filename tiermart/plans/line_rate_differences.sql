-- Symmetric percentage difference of each distinct (discount, tax) pair, in percent points.
WITH pairs AS (
    SELECT DISTINCT CAST(l_discount * 100 AS DOUBLE) AS a, CAST(l_tax * 100 AS DOUBLE) AS b FROM order_lines
)
SELECT a, b,
       CASE WHEN a = 0 AND b = 0 THEN 0.0
            WHEN a = 0 OR b = 0 THEN 100.0
            WHEN a + b = 0 THEN NULL
            ELSE abs((a - b) / ((a + b) / 2)) * 100 END AS pct
FROM pairs
