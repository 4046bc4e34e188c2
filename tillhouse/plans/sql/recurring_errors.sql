-- Error messages by frequency and last occurrence.
WITH operations AS (
    SELECT
        operation_id,
        arg_max(updated_at, event_seq) AS updated_at,
        arg_max(error_message, event_seq) FILTER (WHERE error_message <> '') AS error_message,
        arg_max(failed_stage, event_seq) FILTER (WHERE failed_stage <> '') AS failed_stage
    FROM operation_events
    GROUP BY operation_id
)
SELECT failed_stage, error_message, count(*) AS operations, min(updated_at) AS first_occurrence,
    max(updated_at) AS last_occurrence, last(operation_id ORDER BY updated_at, operation_id) AS last_operation_id
FROM operations
WHERE error_message IS NOT NULL
GROUP BY failed_stage, error_message
