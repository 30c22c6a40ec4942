-- Whether (l_orderkey, l_linenumber) identifies one line item.
WITH per_key AS (
    SELECT l_orderkey, l_linenumber, COUNT(*) AS n FROM order_lines GROUP BY l_orderkey, l_linenumber
)
SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) AS row_count,
       COUNT(*) AS distinct_keys,
       CAST(COALESCE(MAX(n), 0) AS BIGINT) AS max_rows_per_key,
       CAST(COALESCE(SUM(n) FILTER (WHERE l_orderkey IS NULL OR l_linenumber IS NULL), 0) AS BIGINT) AS rows_with_null_key,
       COALESCE(SUM(n), 0) = COUNT(*)
         AND COALESCE(SUM(n) FILTER (WHERE l_orderkey IS NULL OR l_linenumber IS NULL), 0) = 0 AS is_grain
FROM per_key
