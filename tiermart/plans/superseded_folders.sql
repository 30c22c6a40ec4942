-- State folders that the latest finished snapshot of their bucket supersedes.
SELECT folder, bucket_id, kind, batch_id, snapshot_batch_id, size_bytes
FROM (
    SELECT *, max(batch_id) FILTER (kind = 'snapshot' AND finished) OVER (PARTITION BY bucket_id) AS snapshot_batch_id
    FROM stream_folders
)
WHERE (kind = 'delta' AND batch_id <= snapshot_batch_id) OR (kind = 'snapshot' AND batch_id < snapshot_batch_id)
