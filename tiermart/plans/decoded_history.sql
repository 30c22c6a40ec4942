-- Every run's metrics, one row per (run, metric), numbers coerced as the drift check does.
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
)
SELECT run_id, metric, value, CAST(trunc(value) AS BIGINT) AS value_truncated FROM decoded
