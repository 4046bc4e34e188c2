-- Loads, success rate, mean duration, files and records per day.
WITH operations AS (
    SELECT
        operation_id,
        arg_max(operation_type, event_seq) FILTER (WHERE operation_type <> '') AS operation_type,
        arg_max(status, event_seq) AS status,
        arg_min(coalesce(started_at, updated_at), event_seq) AS started_at,
        arg_max(finished_at, event_seq) FILTER (WHERE finished_at IS NOT NULL) AS finished_at
    FROM operation_events
    GROUP BY operation_id
), loads AS (
    SELECT started_at::DATE AS run_date, count(*) AS loads, count(*) FILTER (WHERE status = 'completed') AS completed,
        avg((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) AS mean_seconds
    FROM operations
    WHERE operation_type IN ('load', 'cli_load', 'cli_local_load')
    GROUP BY 1
), files AS (
    SELECT updated_at::DATE AS run_date, count(*) AS files, sum(transaction_count) AS records
    FROM (SELECT DISTINCT * FROM lifecycle_events WHERE stage = 'completed')
    GROUP BY 1
)
SELECT run_date, coalesce(l.loads, 0) AS loads, coalesce(l.completed, 0) AS completed,
    l.completed / l.loads AS success_rate, mean_seconds, coalesce(f.files, 0) AS files_processed,
    coalesce(f.records, 0)::BIGINT AS transactions_loaded
FROM loads l FULL JOIN files f USING (run_date)
