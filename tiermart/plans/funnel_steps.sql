-- The furthest step that each user reaches within 24 hours of a view, and when that attempt began.
WITH known AS (
    SELECT DISTINCT user_id, ts, event_type FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
),
signups AS (
    SELECT v.user_id, v.ts AS started_at, s.ts AS signed_up
    FROM known v JOIN known s
        ON s.user_id = v.user_id AND s.event_type = 'signup' AND s.ts > v.ts AND s.ts <= v.ts + INTERVAL 24 HOURS
    WHERE v.event_type = 'view'
),
reached AS (
    SELECT user_id, 0 AS steps, NULL::TIMESTAMP AS started_at FROM known
    UNION ALL
    SELECT user_id, 1, ts FROM known WHERE event_type = 'view'
    UNION ALL
    SELECT user_id, 2, started_at FROM signups
    UNION ALL
    SELECT s.user_id, 3, s.started_at
    FROM signups s JOIN known p
        ON p.user_id = s.user_id AND p.event_type = 'purchase' AND p.ts > s.signed_up AND p.ts <= s.started_at + INTERVAL 24 HOURS
)
SELECT user_id, steps, MIN(started_at) AS started_at
FROM reached
GROUP BY user_id, steps
QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY steps DESC) = 1
