-- Count and id range of the banknote records per day and source.
SELECT transaction_date, source_folder, count(*) AS records, min(transaction_id_unique) AS min_id,
    max(transaction_id_unique) AS max_id
FROM tx_other
WHERE transaction_type = 21
GROUP BY transaction_date, source_folder
