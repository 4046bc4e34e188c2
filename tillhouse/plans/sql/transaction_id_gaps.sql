-- Runs of ids missing from each source.
WITH stored AS (
    SELECT source_folder, transaction_id_unique AS id FROM tx_item
    UNION ALL SELECT source_folder, transaction_id_unique AS id FROM tx_document
    UNION ALL SELECT source_folder, transaction_id_unique AS id FROM tx_payment
    UNION ALL SELECT source_folder, transaction_id_unique AS id FROM tx_other
), neighbours AS (
    SELECT *, lag(id) OVER (PARTITION BY source_folder ORDER BY id) AS previous FROM (SELECT DISTINCT * FROM stored)
)
SELECT source_folder, previous + 1 AS gap_first, id - 1 AS gap_last, id - previous - 1 AS missing_ids
FROM neighbours
WHERE id - previous > 1
