-- Drift of each run against the run before it, per metric both hold a number for.
WITH history AS (SELECT * FROM run_metadata),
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
values_ AS (
    SELECT run_id, metric,
           CASE WHEN metric = 'sum_avg_order_value' THEN CAST(CAST(trunc(value) AS BIGINT) AS DOUBLE) ELSE value END AS value
    FROM decoded WHERE value IS NOT NULL
),
runs AS (SELECT run_id, LAG(run_id) OVER (ORDER BY run_id) AS previous_run_id FROM run_metadata),
pairs AS (
    SELECT r.run_id, r.previous_run_id, c.metric, c.value AS current, p.value AS previous
    FROM runs r
    JOIN values_ c ON c.run_id = r.run_id
    JOIN values_ p ON p.run_id = r.previous_run_id AND p.metric = c.metric
),
scored AS (
    SELECT *, CASE WHEN current = 0 AND previous = 0 THEN 0.0
                   WHEN current = 0 OR previous = 0 THEN 100.0
                   WHEN current + previous = 0 THEN NULL
                   ELSE abs((current - previous) / ((current + previous) / 2)) * 100 END AS pct_difference
    FROM pairs
)
SELECT run_id, previous_run_id, metric, current, previous, pct_difference,
       COALESCE(pct_difference < 5, FALSE) AS passed
FROM scored
