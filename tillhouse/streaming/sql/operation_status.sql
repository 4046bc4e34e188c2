-- What the live status table holds once all events are in, judged at noon on 2025-03-10.
SELECT operation_id,
    arg_max(status, event_seq) AS status,
    arg_min(coalesce(started_at, updated_at), event_seq) AS started_at,
    arg_max(updated_at, event_seq) AS updated_at,
    arg_max(error_message, event_seq) FILTER (WHERE error_message <> '') AS error_message,
    bool_or(timeout_report_sent) AS timeout_report_sent,
    count(DISTINCT event_seq) AS events,
    arg_max(
        status IN ('started', 'queued', 'processing', 'timeout_reported')
            AND updated_at < TIMESTAMP '2025-03-10 10:00:00',
        event_seq
    ) AS stale
FROM operation_events
GROUP BY operation_id
