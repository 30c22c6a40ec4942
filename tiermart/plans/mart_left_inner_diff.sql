-- Mart rows that differ between the left-joined mart and the inner-join form.
WITH l AS (
    WITH counts AS (
        SELECT l_orderkey, COUNT(l_linenumber) AS num_lineitems FROM order_lines GROUP BY l_orderkey
    ),
    wide AS (
        SELECT o.o_custkey AS customer_key, c.c_name AS customer_name, o.o_totalprice AS totalprice,
               n.num_lineitems
        FROM purchase_orders o
        LEFT JOIN buyers c ON c.c_custkey = o.o_custkey
        LEFT JOIN counts n ON n.l_orderkey = o.o_orderkey
    )
    SELECT customer_key, customer_name,
           MIN(totalprice) AS min_order_value,
           MAX(totalprice) AS max_order_value,
           CAST(SUM(totalprice) AS DOUBLE) / NULLIF(COUNT(totalprice), 0) AS avg_order_value,
           CAST(SUM(num_lineitems) AS DOUBLE) / NULLIF(COUNT(num_lineitems), 0) AS avg_num_items_per_order
    FROM wide
    GROUP BY customer_key, customer_name
),
i AS (
    WITH item_counts AS (
        SELECT l_orderkey, COUNT(*) AS item_count FROM order_lines GROUP BY l_orderkey
    ),
    pairs AS (
        SELECT c.c_custkey, c.c_name, o.o_totalprice, i.item_count
        FROM purchase_orders o
        JOIN item_counts i ON i.l_orderkey = o.o_orderkey
        JOIN buyers c ON c.c_custkey = o.o_custkey
    )
    SELECT c_custkey AS customer_key, c_name AS customer_name,
           MIN(o_totalprice) AS min_order_value,
           MAX(o_totalprice) AS max_order_value,
           CAST(SUM(o_totalprice) AS DOUBLE) / NULLIF(COUNT(o_totalprice), 0) AS avg_order_value,
           CAST(SUM(item_count) AS DOUBLE) / COUNT(*) AS avg_num_items_per_order
    FROM pairs
    GROUP BY c_custkey, c_name
),
j AS (
    SELECT l.customer_key AS lk, l.customer_name AS ln, i.customer_key AS ik, i.customer_name AS iname,
           l.min_order_value AS l_min, l.max_order_value AS l_max, l.avg_order_value AS l_avg,
           l.avg_num_items_per_order AS l_items,
           i.min_order_value AS i_min, i.max_order_value AS i_max, i.avg_order_value AS i_avg,
           i.avg_num_items_per_order AS i_items, l.present AS lp, i.present AS ip
    FROM (SELECT *, TRUE AS present FROM l) AS l
    FULL OUTER JOIN (SELECT *, TRUE AS present FROM i) AS i
      ON l.customer_key IS NOT DISTINCT FROM i.customer_key
     AND l.customer_name IS NOT DISTINCT FROM i.customer_name
)
SELECT CASE WHEN lp THEN lk ELSE ik END AS customer_key,
       CASE WHEN lp THEN ln ELSE iname END AS customer_name,
       COALESCE(lp, FALSE) AS in_left, COALESCE(ip, FALSE) AS in_inner,
       l_avg AS left_avg_order_value, i_avg AS inner_avg_order_value,
       l_items AS left_avg_num_items_per_order, i_items AS inner_avg_num_items_per_order
FROM j
WHERE NOT (COALESCE(lp, FALSE) AND COALESCE(ip, FALSE)
           AND l_min IS NOT DISTINCT FROM i_min AND l_max IS NOT DISTINCT FROM i_max
           AND ((l_avg IS NULL AND i_avg IS NULL) OR abs(l_avg - i_avg) <= 1e-9 * greatest(abs(l_avg), abs(i_avg)))
           AND ((l_items IS NULL AND i_items IS NULL) OR abs(l_items - i_items) <= 1e-9 * greatest(abs(l_items), abs(i_items))))
