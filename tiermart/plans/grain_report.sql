-- Grain profile of every source on its expected key, and of the customer dimension.
SELECT 'region_ref' AS table_name, 'r_regionkey' AS key_columns,
       CAST(COALESCE(SUM(n), 0) AS BIGINT) AS row_count,
       COUNT(*) AS distinct_keys,
       CAST(COALESCE(MAX(n), 0) AS BIGINT) AS max_rows_per_key,
       CAST(COALESCE(SUM(n) FILTER (WHERE r_regionkey IS NULL), 0) AS BIGINT) AS rows_with_null_key,
       COALESCE(SUM(n), 0) = COUNT(*) AND COALESCE(SUM(n) FILTER (WHERE r_regionkey IS NULL), 0) = 0 AS is_grain
FROM (SELECT r_regionkey, COUNT(*) AS n FROM region_ref GROUP BY r_regionkey) AS per_key
UNION ALL
SELECT 'nation_ref' AS table_name, 'n_nationkey' AS key_columns,
       CAST(COALESCE(SUM(n), 0) AS BIGINT) AS row_count,
       COUNT(*) AS distinct_keys,
       CAST(COALESCE(MAX(n), 0) AS BIGINT) AS max_rows_per_key,
       CAST(COALESCE(SUM(n) FILTER (WHERE n_nationkey IS NULL), 0) AS BIGINT) AS rows_with_null_key,
       COALESCE(SUM(n), 0) = COUNT(*) AND COALESCE(SUM(n) FILTER (WHERE n_nationkey IS NULL), 0) = 0 AS is_grain
FROM (SELECT n_nationkey, COUNT(*) AS n FROM nation_ref GROUP BY n_nationkey) AS per_key
UNION ALL
SELECT 'buyers' AS table_name, 'c_custkey' AS key_columns,
       CAST(COALESCE(SUM(n), 0) AS BIGINT) AS row_count,
       COUNT(*) AS distinct_keys,
       CAST(COALESCE(MAX(n), 0) AS BIGINT) AS max_rows_per_key,
       CAST(COALESCE(SUM(n) FILTER (WHERE c_custkey IS NULL), 0) AS BIGINT) AS rows_with_null_key,
       COALESCE(SUM(n), 0) = COUNT(*) AND COALESCE(SUM(n) FILTER (WHERE c_custkey IS NULL), 0) = 0 AS is_grain
FROM (SELECT c_custkey, COUNT(*) AS n FROM buyers GROUP BY c_custkey) AS per_key
UNION ALL
SELECT 'providers' AS table_name, 's_suppkey' AS key_columns,
       CAST(COALESCE(SUM(n), 0) AS BIGINT) AS row_count,
       COUNT(*) AS distinct_keys,
       CAST(COALESCE(MAX(n), 0) AS BIGINT) AS max_rows_per_key,
       CAST(COALESCE(SUM(n) FILTER (WHERE s_suppkey IS NULL), 0) AS BIGINT) AS rows_with_null_key,
       COALESCE(SUM(n), 0) = COUNT(*) AND COALESCE(SUM(n) FILTER (WHERE s_suppkey IS NULL), 0) = 0 AS is_grain
FROM (SELECT s_suppkey, COUNT(*) AS n FROM providers GROUP BY s_suppkey) AS per_key
UNION ALL
SELECT 'products' AS table_name, 'p_partkey' AS key_columns,
       CAST(COALESCE(SUM(n), 0) AS BIGINT) AS row_count,
       COUNT(*) AS distinct_keys,
       CAST(COALESCE(MAX(n), 0) AS BIGINT) AS max_rows_per_key,
       CAST(COALESCE(SUM(n) FILTER (WHERE p_partkey IS NULL), 0) AS BIGINT) AS rows_with_null_key,
       COALESCE(SUM(n), 0) = COUNT(*) AND COALESCE(SUM(n) FILTER (WHERE p_partkey IS NULL), 0) = 0 AS is_grain
FROM (SELECT p_partkey, COUNT(*) AS n FROM products GROUP BY p_partkey) AS per_key
UNION ALL
SELECT 'part_supply' AS table_name, 'ps_partkey,ps_suppkey' AS key_columns,
       CAST(COALESCE(SUM(n), 0) AS BIGINT) AS row_count,
       COUNT(*) AS distinct_keys,
       CAST(COALESCE(MAX(n), 0) AS BIGINT) AS max_rows_per_key,
       CAST(COALESCE(SUM(n) FILTER (WHERE ps_partkey IS NULL OR ps_suppkey IS NULL), 0) AS BIGINT) AS rows_with_null_key,
       COALESCE(SUM(n), 0) = COUNT(*) AND COALESCE(SUM(n) FILTER (WHERE ps_partkey IS NULL OR ps_suppkey IS NULL), 0) = 0 AS is_grain
FROM (SELECT ps_partkey, ps_suppkey, COUNT(*) AS n FROM part_supply GROUP BY ps_partkey, ps_suppkey) AS per_key
UNION ALL
SELECT 'purchase_orders' AS table_name, 'o_orderkey' AS key_columns,
       CAST(COALESCE(SUM(n), 0) AS BIGINT) AS row_count,
       COUNT(*) AS distinct_keys,
       CAST(COALESCE(MAX(n), 0) AS BIGINT) AS max_rows_per_key,
       CAST(COALESCE(SUM(n) FILTER (WHERE o_orderkey IS NULL), 0) AS BIGINT) AS rows_with_null_key,
       COALESCE(SUM(n), 0) = COUNT(*) AND COALESCE(SUM(n) FILTER (WHERE o_orderkey IS NULL), 0) = 0 AS is_grain
FROM (SELECT o_orderkey, COUNT(*) AS n FROM purchase_orders GROUP BY o_orderkey) AS per_key
UNION ALL
SELECT 'order_lines' AS table_name, 'l_orderkey,l_linenumber' AS key_columns,
       CAST(COALESCE(SUM(n), 0) AS BIGINT) AS row_count,
       COUNT(*) AS distinct_keys,
       CAST(COALESCE(MAX(n), 0) AS BIGINT) AS max_rows_per_key,
       CAST(COALESCE(SUM(n) FILTER (WHERE l_orderkey IS NULL OR l_linenumber IS NULL), 0) AS BIGINT) AS rows_with_null_key,
       COALESCE(SUM(n), 0) = COUNT(*) AND COALESCE(SUM(n) FILTER (WHERE l_orderkey IS NULL OR l_linenumber IS NULL), 0) = 0 AS is_grain
FROM (SELECT l_orderkey, l_linenumber, COUNT(*) AS n FROM order_lines GROUP BY l_orderkey, l_linenumber) AS per_key
UNION ALL
SELECT 'run_metadata' AS table_name, 'run_id' AS key_columns,
       CAST(COALESCE(SUM(n), 0) AS BIGINT) AS row_count,
       COUNT(*) AS distinct_keys,
       CAST(COALESCE(MAX(n), 0) AS BIGINT) AS max_rows_per_key,
       CAST(COALESCE(SUM(n) FILTER (WHERE run_id IS NULL), 0) AS BIGINT) AS rows_with_null_key,
       COALESCE(SUM(n), 0) = COUNT(*) AND COALESCE(SUM(n) FILTER (WHERE run_id IS NULL), 0) = 0 AS is_grain
FROM (SELECT run_id, COUNT(*) AS n FROM run_metadata GROUP BY run_id) AS per_key
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_key' AS key_columns,
       CAST(COALESCE(SUM(n), 0) AS BIGINT) AS row_count,
       COUNT(*) AS distinct_keys,
       CAST(COALESCE(MAX(n), 0) AS BIGINT) AS max_rows_per_key,
       CAST(COALESCE(SUM(n) FILTER (WHERE customer_key IS NULL), 0) AS BIGINT) AS rows_with_null_key,
       COALESCE(SUM(n), 0) = COUNT(*) AND COALESCE(SUM(n) FILTER (WHERE customer_key IS NULL), 0) = 0 AS is_grain
FROM (SELECT customer_key, COUNT(*) AS n FROM (SELECT c_custkey AS customer_key FROM buyers) AS dim GROUP BY customer_key) AS per_key
