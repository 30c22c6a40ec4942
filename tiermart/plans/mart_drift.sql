-- This run's truncated metrics against the latest recorded run.
WITH mart AS (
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
current_ AS (
    SELECT 'sum_avg_num_items_per_order' AS metric,
           CAST(COALESCE(SUM(avg_num_items_per_order), 0) AS DOUBLE) AS current
    FROM mart
    UNION ALL
    SELECT 'sum_avg_order_value', CAST(COALESCE(SUM(CAST(trunc(avg_order_value) AS BIGINT)), 0) AS DOUBLE)
    FROM mart
),
history AS (SELECT * FROM run_metadata WHERE run_id = (SELECT MAX(run_id) FROM run_metadata)),
entries AS (
    SELECT h.run_id, k.metric,
           json_type(h.metadata, '$."' || replace(k.metric, '"', '\\"') || '"') AS kind,
           json_extract_string(h.metadata, '$."' || replace(k.metric, '"', '\\"') || '"') AS raw
    FROM history h,
         unnest(CASE WHEN json_valid(h.metadata) AND json_type(h.metadata) = 'OBJECT'
                     THEN json_keys(h.metadata) END) AS k(metric)
),
decoded AS (
    SELECT run_id, metric,
           CASE WHEN kind IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(raw AS DOUBLE)
                WHEN kind = 'VARCHAR'
                 AND regexp_full_match(raw, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN CAST(trim(raw) AS DOUBLE) END AS value
    FROM entries
),
previous_ AS (
    SELECT metric,
           CASE WHEN metric = 'sum_avg_order_value' THEN CAST(CAST(trunc(value) AS BIGINT) AS DOUBLE)
                ELSE value END AS previous
    FROM decoded
    WHERE value IS NOT NULL
),
compared AS (
    SELECT c.metric, c.current, p.previous,
           CASE WHEN current = 0 AND previous = 0 THEN 0.0
                WHEN current = 0 OR previous = 0 THEN 100.0
                WHEN current + previous = 0 THEN NULL
                ELSE abs((current - previous) / ((current + previous) / 2)) * 100 END AS pct_difference
    FROM current_ c
    JOIN previous_ p ON p.metric = c.metric
)
SELECT metric, current, previous, pct_difference FROM compared
