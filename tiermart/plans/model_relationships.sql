-- Cardinality and match profile of every join the model makes.
(
    WITH l AS (SELECT c_nationkey AS k, COUNT(*) AS ln FROM buyers WHERE c_nationkey IS NOT NULL GROUP BY 1),
         r AS (SELECT n_nationkey AS k, COUNT(*) AS rn FROM nation_ref WHERE n_nationkey IS NOT NULL GROUP BY 1),
         j AS (SELECT l.k AS lk, r.k AS rk, l.ln, r.rn FROM l FULL OUTER JOIN r ON l.k = r.k),
         s AS (
             SELECT MAX(ln) FILTER (WHERE lk IS NOT NULL AND rk IS NOT NULL) AS left_max,
                    MAX(rn) FILTER (WHERE lk IS NOT NULL AND rk IS NOT NULL) AS right_max,
                    COUNT(*) FILTER (WHERE rk IS NULL) AS unmatched_left_keys,
                    COUNT(*) FILTER (WHERE lk IS NULL) AS unmatched_right_keys
             FROM j
         )
    SELECT 'buyers_to_nation_ref' AS join_name,
           CASE WHEN left_max IS NULL THEN 'none'
                ELSE (CASE WHEN left_max = 1 THEN '1' ELSE 'N' END) || ':' || (CASE WHEN right_max = 1 THEN '1' ELSE 'N' END)
           END AS relationship,
           CAST(left_max AS BIGINT) AS left_max, CAST(right_max AS BIGINT) AS right_max,
           CAST(unmatched_left_keys AS BIGINT) AS unmatched_left_keys,
           CAST(unmatched_right_keys AS BIGINT) AS unmatched_right_keys,
           CAST((SELECT COUNT(*) FROM buyers WHERE c_nationkey IS NULL) AS BIGINT) AS null_left_rows
    FROM s
)
UNION ALL
(
    WITH l AS (SELECT n_regionkey AS k, COUNT(*) AS ln FROM nation_ref WHERE n_regionkey IS NOT NULL GROUP BY 1),
         r AS (SELECT r_regionkey AS k, COUNT(*) AS rn FROM region_ref WHERE r_regionkey IS NOT NULL GROUP BY 1),
         j AS (SELECT l.k AS lk, r.k AS rk, l.ln, r.rn FROM l FULL OUTER JOIN r ON l.k = r.k),
         s AS (
             SELECT MAX(ln) FILTER (WHERE lk IS NOT NULL AND rk IS NOT NULL) AS left_max,
                    MAX(rn) FILTER (WHERE lk IS NOT NULL AND rk IS NOT NULL) AS right_max,
                    COUNT(*) FILTER (WHERE rk IS NULL) AS unmatched_left_keys,
                    COUNT(*) FILTER (WHERE lk IS NULL) AS unmatched_right_keys
             FROM j
         )
    SELECT 'nation_ref_to_region_ref' AS join_name,
           CASE WHEN left_max IS NULL THEN 'none'
                ELSE (CASE WHEN left_max = 1 THEN '1' ELSE 'N' END) || ':' || (CASE WHEN right_max = 1 THEN '1' ELSE 'N' END)
           END AS relationship,
           CAST(left_max AS BIGINT) AS left_max, CAST(right_max AS BIGINT) AS right_max,
           CAST(unmatched_left_keys AS BIGINT) AS unmatched_left_keys,
           CAST(unmatched_right_keys AS BIGINT) AS unmatched_right_keys,
           CAST((SELECT COUNT(*) FROM nation_ref WHERE n_regionkey IS NULL) AS BIGINT) AS null_left_rows
    FROM s
)
UNION ALL
(
    WITH l AS (SELECT o_custkey AS k, COUNT(*) AS ln FROM purchase_orders WHERE o_custkey IS NOT NULL GROUP BY 1),
         r AS (SELECT c_custkey AS k, COUNT(*) AS rn FROM buyers WHERE c_custkey IS NOT NULL GROUP BY 1),
         j AS (SELECT l.k AS lk, r.k AS rk, l.ln, r.rn FROM l FULL OUTER JOIN r ON l.k = r.k),
         s AS (
             SELECT MAX(ln) FILTER (WHERE lk IS NOT NULL AND rk IS NOT NULL) AS left_max,
                    MAX(rn) FILTER (WHERE lk IS NOT NULL AND rk IS NOT NULL) AS right_max,
                    COUNT(*) FILTER (WHERE rk IS NULL) AS unmatched_left_keys,
                    COUNT(*) FILTER (WHERE lk IS NULL) AS unmatched_right_keys
             FROM j
         )
    SELECT 'purchase_orders_to_buyers' AS join_name,
           CASE WHEN left_max IS NULL THEN 'none'
                ELSE (CASE WHEN left_max = 1 THEN '1' ELSE 'N' END) || ':' || (CASE WHEN right_max = 1 THEN '1' ELSE 'N' END)
           END AS relationship,
           CAST(left_max AS BIGINT) AS left_max, CAST(right_max AS BIGINT) AS right_max,
           CAST(unmatched_left_keys AS BIGINT) AS unmatched_left_keys,
           CAST(unmatched_right_keys AS BIGINT) AS unmatched_right_keys,
           CAST((SELECT COUNT(*) FROM purchase_orders WHERE o_custkey IS NULL) AS BIGINT) AS null_left_rows
    FROM s
)
UNION ALL
(
    WITH l AS (SELECT l_orderkey AS k, COUNT(*) AS ln FROM order_lines WHERE l_orderkey IS NOT NULL GROUP BY 1),
         r AS (SELECT o_orderkey AS k, COUNT(*) AS rn FROM purchase_orders WHERE o_orderkey IS NOT NULL GROUP BY 1),
         j AS (SELECT l.k AS lk, r.k AS rk, l.ln, r.rn FROM l FULL OUTER JOIN r ON l.k = r.k),
         s AS (
             SELECT MAX(ln) FILTER (WHERE lk IS NOT NULL AND rk IS NOT NULL) AS left_max,
                    MAX(rn) FILTER (WHERE lk IS NOT NULL AND rk IS NOT NULL) AS right_max,
                    COUNT(*) FILTER (WHERE rk IS NULL) AS unmatched_left_keys,
                    COUNT(*) FILTER (WHERE lk IS NULL) AS unmatched_right_keys
             FROM j
         )
    SELECT 'order_lines_to_purchase_orders' AS join_name,
           CASE WHEN left_max IS NULL THEN 'none'
                ELSE (CASE WHEN left_max = 1 THEN '1' ELSE 'N' END) || ':' || (CASE WHEN right_max = 1 THEN '1' ELSE 'N' END)
           END AS relationship,
           CAST(left_max AS BIGINT) AS left_max, CAST(right_max AS BIGINT) AS right_max,
           CAST(unmatched_left_keys AS BIGINT) AS unmatched_left_keys,
           CAST(unmatched_right_keys AS BIGINT) AS unmatched_right_keys,
           CAST((SELECT COUNT(*) FROM order_lines WHERE l_orderkey IS NULL) AS BIGINT) AS null_left_rows
    FROM s
)
UNION ALL
(
    WITH l AS (SELECT l_partkey AS k, COUNT(*) AS ln FROM order_lines WHERE l_partkey IS NOT NULL GROUP BY 1),
         r AS (SELECT p_partkey AS k, COUNT(*) AS rn FROM products WHERE p_partkey IS NOT NULL GROUP BY 1),
         j AS (SELECT l.k AS lk, r.k AS rk, l.ln, r.rn FROM l FULL OUTER JOIN r ON l.k = r.k),
         s AS (
             SELECT MAX(ln) FILTER (WHERE lk IS NOT NULL AND rk IS NOT NULL) AS left_max,
                    MAX(rn) FILTER (WHERE lk IS NOT NULL AND rk IS NOT NULL) AS right_max,
                    COUNT(*) FILTER (WHERE rk IS NULL) AS unmatched_left_keys,
                    COUNT(*) FILTER (WHERE lk IS NULL) AS unmatched_right_keys
             FROM j
         )
    SELECT 'order_lines_to_products' AS join_name,
           CASE WHEN left_max IS NULL THEN 'none'
                ELSE (CASE WHEN left_max = 1 THEN '1' ELSE 'N' END) || ':' || (CASE WHEN right_max = 1 THEN '1' ELSE 'N' END)
           END AS relationship,
           CAST(left_max AS BIGINT) AS left_max, CAST(right_max AS BIGINT) AS right_max,
           CAST(unmatched_left_keys AS BIGINT) AS unmatched_left_keys,
           CAST(unmatched_right_keys AS BIGINT) AS unmatched_right_keys,
           CAST((SELECT COUNT(*) FROM order_lines WHERE l_partkey IS NULL) AS BIGINT) AS null_left_rows
    FROM s
)
UNION ALL
(
    WITH l AS (SELECT l_suppkey AS k, COUNT(*) AS ln FROM order_lines WHERE l_suppkey IS NOT NULL GROUP BY 1),
         r AS (SELECT s_suppkey AS k, COUNT(*) AS rn FROM providers WHERE s_suppkey IS NOT NULL GROUP BY 1),
         j AS (SELECT l.k AS lk, r.k AS rk, l.ln, r.rn FROM l FULL OUTER JOIN r ON l.k = r.k),
         s AS (
             SELECT MAX(ln) FILTER (WHERE lk IS NOT NULL AND rk IS NOT NULL) AS left_max,
                    MAX(rn) FILTER (WHERE lk IS NOT NULL AND rk IS NOT NULL) AS right_max,
                    COUNT(*) FILTER (WHERE rk IS NULL) AS unmatched_left_keys,
                    COUNT(*) FILTER (WHERE lk IS NULL) AS unmatched_right_keys
             FROM j
         )
    SELECT 'order_lines_to_providers' AS join_name,
           CASE WHEN left_max IS NULL THEN 'none'
                ELSE (CASE WHEN left_max = 1 THEN '1' ELSE 'N' END) || ':' || (CASE WHEN right_max = 1 THEN '1' ELSE 'N' END)
           END AS relationship,
           CAST(left_max AS BIGINT) AS left_max, CAST(right_max AS BIGINT) AS right_max,
           CAST(unmatched_left_keys AS BIGINT) AS unmatched_left_keys,
           CAST(unmatched_right_keys AS BIGINT) AS unmatched_right_keys,
           CAST((SELECT COUNT(*) FROM order_lines WHERE l_suppkey IS NULL) AS BIGINT) AS null_left_rows
    FROM s
)
UNION ALL
(
    WITH l AS (SELECT ps_partkey AS k, COUNT(*) AS ln FROM part_supply WHERE ps_partkey IS NOT NULL GROUP BY 1),
         r AS (SELECT p_partkey AS k, COUNT(*) AS rn FROM products WHERE p_partkey IS NOT NULL GROUP BY 1),
         j AS (SELECT l.k AS lk, r.k AS rk, l.ln, r.rn FROM l FULL OUTER JOIN r ON l.k = r.k),
         s AS (
             SELECT MAX(ln) FILTER (WHERE lk IS NOT NULL AND rk IS NOT NULL) AS left_max,
                    MAX(rn) FILTER (WHERE lk IS NOT NULL AND rk IS NOT NULL) AS right_max,
                    COUNT(*) FILTER (WHERE rk IS NULL) AS unmatched_left_keys,
                    COUNT(*) FILTER (WHERE lk IS NULL) AS unmatched_right_keys
             FROM j
         )
    SELECT 'part_supply_to_products' AS join_name,
           CASE WHEN left_max IS NULL THEN 'none'
                ELSE (CASE WHEN left_max = 1 THEN '1' ELSE 'N' END) || ':' || (CASE WHEN right_max = 1 THEN '1' ELSE 'N' END)
           END AS relationship,
           CAST(left_max AS BIGINT) AS left_max, CAST(right_max AS BIGINT) AS right_max,
           CAST(unmatched_left_keys AS BIGINT) AS unmatched_left_keys,
           CAST(unmatched_right_keys AS BIGINT) AS unmatched_right_keys,
           CAST((SELECT COUNT(*) FROM part_supply WHERE ps_partkey IS NULL) AS BIGINT) AS null_left_rows
    FROM s
)
