-- Sales, supply cost, late and returned lines per supplier, over current line items.
WITH lines AS (
    (SELECT * FROM order_lines WHERE l_linenumber IS NOT NULL
     QUALIFY ROW_NUMBER() OVER (PARTITION BY l_orderkey, l_linenumber
        ORDER BY l_ingested_at DESC, l_partkey DESC NULLS LAST, l_suppkey DESC NULLS LAST, l_quantity DESC NULLS LAST,
                 l_extendedprice DESC NULLS LAST, l_discount DESC NULLS LAST, l_tax DESC NULLS LAST, l_returnflag DESC NULLS LAST,
                 l_linestatus DESC NULLS LAST, l_shipdate DESC NULLS LAST, l_commitdate DESC NULLS LAST, l_receiptdate DESC NULLS LAST) = 1)
    UNION ALL
    SELECT DISTINCT * FROM order_lines WHERE l_linenumber IS NULL
),
prices AS (SELECT ps_partkey, ps_suppkey, MIN(ps_supplycost) AS cost FROM part_supply GROUP BY ALL),
suppliers AS (SELECT DISTINCT s_suppkey, s_name, n_name FROM providers LEFT JOIN nation_ref ON s_nationkey = n_nationkey)
SELECT l_suppkey AS supplier_key, s_name AS supplier_name, n_name AS nation_name, COUNT(*) AS num_lines,
       SUM(l_extendedprice * (1 - l_discount)) AS revenue, SUM(l_quantity * cost) AS supply_cost,
       COUNT(*) - COUNT(l_quantity * cost) AS uncosted_lines, COUNT(*) FILTER (l_receiptdate > l_commitdate) AS late_lines,
       COUNT(*) FILTER (l_returnflag = 'R') AS returned_lines
FROM lines LEFT JOIN prices ON l_partkey = ps_partkey AND l_suppkey = ps_suppkey LEFT JOIN suppliers ON l_suppkey = s_suppkey
GROUP BY l_suppkey, s_name, n_name
