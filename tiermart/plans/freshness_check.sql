WITH latest AS (
    SELECT max(run_id) AS run_id FROM run_metadata
),
times AS (
    SELECT strptime(run_id, '%Y-%m-%d-%H-%M') AS ran, unnest([720, 721]) AS minutes FROM latest
)
SELECT 'freshness' AS check_name, 'run_metadata' AS subject,
       strftime(ran + to_minutes(minutes), '%Y-%m-%d-%H-%M') AS as_of,
       minutes / 60.0 AS observed, 12.0 AS threshold, minutes <= 720 AS passed
FROM times
