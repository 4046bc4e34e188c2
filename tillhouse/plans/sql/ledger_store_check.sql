-- Record keys on which ledger and store disagree.
WITH stored AS (
    SELECT table_name, source_folder, transaction_id_unique FROM tx_item
    UNION ALL SELECT table_name, source_folder, transaction_id_unique FROM tx_document
    UNION ALL SELECT table_name, source_folder, transaction_id_unique FROM tx_payment
    UNION ALL SELECT table_name, source_folder, transaction_id_unique FROM tx_other
), lists AS (
    SELECT logical_key, source_folder, unnest(map_entries(transaction_manifest::JSON::MAP(VARCHAR, BIGINT[]))) AS list
    FROM load_ledger
), listed AS (
    SELECT table_name, source_folder, transaction_id_unique, count(DISTINCT logical_key) AS files
    FROM (SELECT *, list.key AS table_name, unnest(list.value) AS transaction_id_unique FROM lists)
    GROUP BY table_name, source_folder, transaction_id_unique
)
SELECT table_name, source_folder, transaction_id_unique,
    CASE WHEN is_stored IS NULL THEN 'lost' WHEN files IS NULL THEN 'unlisted' WHEN files > 1 THEN 'shared' END
        AS finding,
    coalesce(files, 0) AS entries
FROM listed FULL JOIN (SELECT *, true AS is_stored FROM stored) USING (table_name, source_folder, transaction_id_unique)
WHERE finding IS NOT NULL
