-- Consecutive runs more than 12 hours apart, with the gap in hours.
WITH runs AS (
    SELECT run_id, LEAD(run_id) OVER (ORDER BY run_id) AS next_run_id FROM run_metadata
)
SELECT run_id, next_run_id,
       (epoch(strptime(next_run_id, '%Y-%m-%d-%H-%M')) - epoch(strptime(run_id, '%Y-%m-%d-%H-%M'))) / 3600.0 AS gap_hours
FROM runs
WHERE next_run_id IS NOT NULL
  AND (epoch(strptime(next_run_id, '%Y-%m-%d-%H-%M')) - epoch(strptime(run_id, '%Y-%m-%d-%H-%M'))) / 3600.0 > 12
