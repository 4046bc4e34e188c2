-- Roster sources without a queued file for a requested day.
WITH queued AS (
    SELECT source_folder, requested_date
    FROM export_files f
    WHERE NOT starts_with(file_name, '.') AND NOT ends_with(file_name, '.processed')
        AND file_name <> 'SaveResult001.txt'
        AND NOT EXISTS (
            SELECT 1 FROM export_files m
            WHERE m.run_id = f.run_id AND m.source_folder = f.source_folder
                AND m.file_name = f.file_name || '.processed'
        )
), expected AS (
    SELECT source_folder, requested_date, count(*) AS runs_asked, max(started_at) AS last_asked_at
    FROM (SELECT DISTINCT kassa_code || '/' || folder_name AS source_folder FROM source_roster), load_runs
    GROUP BY source_folder, requested_date
)
SELECT *, EXISTS (
    SELECT 1 FROM load_ledger l WHERE l.source_folder = e.source_folder AND l.requested_date = e.requested_date
) AS loaded_earlier
FROM expected e ANTI JOIN queued USING (source_folder, requested_date)
