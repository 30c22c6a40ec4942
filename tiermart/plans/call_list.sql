-- Contact details of every customer with the figures of their current orders.
WITH orders AS (
    SELECT * FROM purchase_orders
    QUALIFY ROW_NUMBER() OVER (PARTITION BY o_orderkey ORDER BY o_ingested_at DESC, o_custkey DESC NULLS LAST,
        o_orderstatus DESC NULLS LAST, o_totalprice DESC NULLS LAST, o_orderdate DESC NULLS LAST) = 1
),
contacts AS (
    SELECT DISTINCT c_custkey, c_name, c_phone, c_mktsegment, n_name, r_name
    FROM buyers LEFT JOIN nation_ref ON c_nationkey = n_nationkey LEFT JOIN region_ref ON n_regionkey = r_regionkey
)
SELECT c_custkey AS customer_key, c_name AS customer_name, c_phone AS phone, c_mktsegment AS market_segment, n_name AS nation_name, r_name AS region_name,
       COUNT(o_orderkey) AS num_orders, MAX(o_orderdate) AS last_order_date, MIN(o_totalprice) AS min_order_value, MAX(o_totalprice) AS max_order_value,
       CAST(SUM(o_totalprice) AS DOUBLE) / NULLIF(COUNT(o_totalprice), 0) AS avg_order_value
FROM contacts LEFT JOIN orders ON c_custkey = o_custkey
GROUP BY ALL
