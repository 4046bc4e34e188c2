-- Failed load requests and what to do about each.
WITH operations AS (
    SELECT
        operation_id,
        arg_max(request_id, event_seq) FILTER (WHERE request_id <> '') AS request_id,
        arg_max(operation_type, event_seq) FILTER (WHERE operation_type <> '') AS operation_type,
        arg_max(status, event_seq) AS status,
        arg_max(updated_at, event_seq) AS updated_at,
        arg_max(error_message, event_seq) FILTER (WHERE error_message <> '') AS error_message
    FROM operation_events
    GROUP BY operation_id
), failures AS (
    SELECT request_id, count(*) AS attempts, min(updated_at) AS first_failed_at, max(updated_at) AS last_failed_at,
        last(error_message ORDER BY updated_at, operation_id) AS last_error
    FROM operations
    WHERE operation_type = 'load' AND request_id IS NOT NULL AND status IN ('failed', 'partial', 'abandoned')
    GROUP BY request_id
)
SELECT *, CASE
    WHEN EXISTS (
        SELECT 1 FROM operations o
        WHERE o.request_id = f.request_id AND operation_type = 'load' AND status = 'completed'
            AND updated_at >= last_failed_at
    ) THEN 'resolved'
    WHEN attempts < 3 THEN 'retry'
    ELSE 'give_up'
END AS action
FROM failures f
