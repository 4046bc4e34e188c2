-- The operations at noon on 2025-03-10, with those silent for over two hours abandoned.
WITH operations AS (
    SELECT
        operation_id,
        arg_max(status, event_seq) AS status,
        arg_max(updated_at, event_seq) AS updated_at,
        arg_max(finished_at, event_seq) FILTER (WHERE finished_at IS NOT NULL) AS finished_at,
        arg_max(error_message, event_seq) FILTER (WHERE error_message <> '') AS error_message,
        arg_max(failed_stage, event_seq) FILTER (WHERE failed_stage <> '') AS failed_stage,
        arg_max(crash_suspected, event_seq) AS crash_suspected
    FROM operation_events
    GROUP BY operation_id
), judged AS (
    SELECT *, TIMESTAMP '2025-03-10 12:00:00' AS now,
        status IN ('started', 'queued', 'processing', 'timeout_reported')
            AND updated_at < TIMESTAMP '2025-03-10 10:00:00' AS recovered
    FROM operations
)
SELECT operation_id, status, updated_at, finished_at, error_message, failed_stage, crash_suspected, recovered
FROM judged
WHERE NOT recovered
UNION ALL
SELECT operation_id, 'abandoned', now, coalesce(finished_at, now),
    coalesce(error_message, 'operation abandoned after restart or stale timeout'),
    coalesce(failed_stage, 'stale_operation_recovery'), true, true
FROM judged
WHERE recovered
