-- Order value by region, nation and year with subtotals, over current orders.
WITH orders AS (
    SELECT o_custkey, year(o_orderdate) AS order_year, o_totalprice
    FROM purchase_orders
    QUALIFY ROW_NUMBER() OVER (PARTITION BY o_orderkey ORDER BY o_ingested_at DESC, o_custkey DESC NULLS LAST,
        o_orderstatus DESC NULLS LAST, o_totalprice DESC NULLS LAST, o_orderdate DESC NULLS LAST) = 1
),
nations AS (SELECT DISTINCT n_nationkey, n_name, r_name FROM nation_ref LEFT JOIN region_ref ON n_regionkey = r_regionkey),
homes AS (SELECT c_custkey, MIN(c_nationkey) AS home FROM buyers WHERE c_nationkey IN (SELECT n_nationkey FROM nations) GROUP BY c_custkey),
placed AS (
    SELECT r_name AS region_name, n_name AS nation_name, order_year, o_custkey, o_totalprice
    FROM orders LEFT JOIN homes ON o_custkey = c_custkey LEFT JOIN nations ON home = n_nationkey
)
SELECT CASE GROUPING(region_name, nation_name, order_year) WHEN 7 THEN 'all' WHEN 3 THEN 'region' WHEN 1 THEN 'nation' ELSE 'year' END AS level,
       region_name, nation_name, order_year, COUNT(DISTINCT o_custkey) AS num_customers, COUNT(*) AS num_orders, SUM(o_totalprice) AS order_value
FROM placed
GROUP BY GROUPING SETS ((), (region_name), (region_name, nation_name), (region_name, nation_name, order_year))
