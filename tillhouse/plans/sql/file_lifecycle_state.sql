-- Each file version's current stage.
WITH events AS (SELECT DISTINCT * FROM lifecycle_events), latest AS (
    SELECT *, count(*) OVER (PARTITION BY version_key) AS saves
    FROM events
    QUALIFY row_number() OVER (PARTITION BY version_key ORDER BY event_seq DESC) = 1
), completed AS (
    SELECT logical_key, version_key, true AS is_latest
    FROM events
    WHERE stage = 'completed'
    QUALIFY row_number() OVER (PARTITION BY logical_key ORDER BY event_seq DESC) = 1
)
SELECT version_key, logical_key, stage, last_error, updated_at, saves, coalesce(is_latest, false) AS latest_completed
FROM latest LEFT JOIN completed USING (logical_key, version_key)
