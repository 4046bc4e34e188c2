-- The ten newest seconds of item activity.
SELECT
    row_number() OVER (
        ORDER BY transaction_date DESC NULLS LAST, transaction_time DESC NULLS LAST, transaction_type, source_folder
    ) AS position,
    transaction_date, transaction_time, transaction_type, source_folder, count(*) AS records
FROM tx_item
WHERE transaction_type IN (1, 11)
GROUP BY transaction_date, transaction_time, transaction_type, source_folder
QUALIFY position <= 10
