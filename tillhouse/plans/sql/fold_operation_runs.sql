-- One current row per load or download.
SELECT
    operation_id,
    arg_max(request_id, event_seq) FILTER (WHERE request_id <> '') AS request_id,
    arg_max(operation_type, event_seq) FILTER (WHERE operation_type <> '') AS operation_type,
    arg_max(status, event_seq) AS status,
    arg_max(requested_date, event_seq) FILTER (WHERE requested_date <> '') AS requested_date,
    arg_max(source_folder, event_seq) FILTER (WHERE source_folder <> '') AS source_folder,
    arg_max(coalesce(nullif(component, ''), 'etl'), event_seq) AS component,
    arg_max(instance_id, event_seq) FILTER (WHERE instance_id <> '') AS instance_id,
    arg_min(coalesce(started_at, updated_at), event_seq) AS started_at,
    arg_max(updated_at, event_seq) AS updated_at,
    arg_max(finished_at, event_seq) FILTER (WHERE finished_at IS NOT NULL) AS finished_at,
    arg_max(error_message, event_seq) FILTER (WHERE error_message <> '') AS error_message,
    arg_max(failed_stage, event_seq) FILTER (WHERE failed_stage <> '') AS failed_stage,
    bool_or(timeout_report_sent) AS timeout_report_sent,
    arg_max(crash_suspected, event_seq) AS crash_suspected
FROM operation_events
GROUP BY operation_id
