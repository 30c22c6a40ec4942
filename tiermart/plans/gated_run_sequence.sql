-- The gated run sequence over growing order cut-offs: each run against the last run that passed.
WITH RECURSIVE per_cutoff AS (
    WITH cutoffs(cutoff) AS (
        VALUES (DATE '1994-01-01'), (DATE '1995-01-01'), (DATE '1996-01-01'),
               (DATE '1997-01-01'), (DATE '1998-01-01'), (DATE '1998-08-03')
    ),
    counts AS (
        SELECT l_orderkey, COUNT(l_linenumber) AS num_lineitems FROM order_lines GROUP BY l_orderkey
    ),
    wide AS (
        SELECT k.cutoff, o.o_custkey AS customer_key, c.c_name AS customer_name, o.o_totalprice AS totalprice,
               n.num_lineitems
        FROM cutoffs k
        JOIN purchase_orders o ON o.o_orderdate < k.cutoff
        LEFT JOIN buyers c ON c.c_custkey = o.o_custkey
        LEFT JOIN counts n ON n.l_orderkey = o.o_orderkey
    ),
    marts AS (
        SELECT cutoff, customer_key, customer_name,
               CAST(SUM(totalprice) AS DOUBLE) / NULLIF(COUNT(totalprice), 0) AS avg_order_value,
               CAST(SUM(num_lineitems) AS DOUBLE) / NULLIF(COUNT(num_lineitems), 0) AS avg_num_items_per_order
        FROM wide
        GROUP BY cutoff, customer_key, customer_name
    )
    SELECT k.cutoff,
           COUNT(m.cutoff) AS customers,
           CAST(COALESCE(SUM(m.avg_num_items_per_order), 0) AS DOUBLE) AS sum_avg_num_items_per_order,
           CAST(COALESCE(SUM(m.avg_order_value), 0) AS DOUBLE) AS sum_avg_order_value,
           CAST(COALESCE(SUM(CAST(trunc(m.avg_order_value) AS BIGINT)), 0) AS BIGINT) AS sum_avg_order_value_truncated
    FROM cutoffs k
    LEFT JOIN marts m ON m.cutoff = k.cutoff
    GROUP BY k.cutoff
),
ordered AS (
    SELECT ROW_NUMBER() OVER (ORDER BY cutoff) AS i, cutoff,
           sum_avg_num_items_per_order AS items,
           CAST(sum_avg_order_value_truncated AS DOUBLE) AS value
    FROM per_cutoff
),
gate(i, cutoff, items, value, baseline_cutoff, passed, base_cutoff, base_items, base_value) AS (
    SELECT i, cutoff, items, value, CAST(NULL AS DATE), TRUE, cutoff, items, value
    FROM ordered WHERE i = 1
    UNION ALL
    SELECT o.i, o.cutoff, o.items, o.value, g.base_cutoff,
           COALESCE((CASE WHEN o.items = 0 AND g.base_items = 0 THEN 0.0
                  WHEN o.items = 0 OR g.base_items = 0 THEN 100.0
                  WHEN o.items + g.base_items = 0 THEN NULL
                  ELSE abs((o.items - g.base_items) / ((o.items + g.base_items) / 2)) * 100 END) < 5 AND (CASE WHEN o.value = 0 AND g.base_value = 0 THEN 0.0
                  WHEN o.value = 0 OR g.base_value = 0 THEN 100.0
                  WHEN o.value + g.base_value = 0 THEN NULL
                  ELSE abs((o.value - g.base_value) / ((o.value + g.base_value) / 2)) * 100 END) < 5, FALSE),
           CASE WHEN COALESCE((CASE WHEN o.items = 0 AND g.base_items = 0 THEN 0.0
                  WHEN o.items = 0 OR g.base_items = 0 THEN 100.0
                  WHEN o.items + g.base_items = 0 THEN NULL
                  ELSE abs((o.items - g.base_items) / ((o.items + g.base_items) / 2)) * 100 END) < 5 AND (CASE WHEN o.value = 0 AND g.base_value = 0 THEN 0.0
                  WHEN o.value = 0 OR g.base_value = 0 THEN 100.0
                  WHEN o.value + g.base_value = 0 THEN NULL
                  ELSE abs((o.value - g.base_value) / ((o.value + g.base_value) / 2)) * 100 END) < 5, FALSE) THEN o.cutoff ELSE g.base_cutoff END,
           CASE WHEN COALESCE((CASE WHEN o.items = 0 AND g.base_items = 0 THEN 0.0
                  WHEN o.items = 0 OR g.base_items = 0 THEN 100.0
                  WHEN o.items + g.base_items = 0 THEN NULL
                  ELSE abs((o.items - g.base_items) / ((o.items + g.base_items) / 2)) * 100 END) < 5 AND (CASE WHEN o.value = 0 AND g.base_value = 0 THEN 0.0
                  WHEN o.value = 0 OR g.base_value = 0 THEN 100.0
                  WHEN o.value + g.base_value = 0 THEN NULL
                  ELSE abs((o.value - g.base_value) / ((o.value + g.base_value) / 2)) * 100 END) < 5, FALSE) THEN o.items ELSE g.base_items END,
           CASE WHEN COALESCE((CASE WHEN o.items = 0 AND g.base_items = 0 THEN 0.0
                  WHEN o.items = 0 OR g.base_items = 0 THEN 100.0
                  WHEN o.items + g.base_items = 0 THEN NULL
                  ELSE abs((o.items - g.base_items) / ((o.items + g.base_items) / 2)) * 100 END) < 5 AND (CASE WHEN o.value = 0 AND g.base_value = 0 THEN 0.0
                  WHEN o.value = 0 OR g.base_value = 0 THEN 100.0
                  WHEN o.value + g.base_value = 0 THEN NULL
                  ELSE abs((o.value - g.base_value) / ((o.value + g.base_value) / 2)) * 100 END) < 5, FALSE) THEN o.value ELSE g.base_value END
    FROM gate g
    JOIN ordered o ON o.i = g.i + 1
)
SELECT cutoff, items AS sum_avg_num_items_per_order, CAST(value AS BIGINT) AS sum_avg_order_value,
       baseline_cutoff, passed
FROM gate
