-- Records that two sources both hold, per pair of sources and day.
WITH stored AS (
    SELECT * EXCLUDE (employee_code) FROM tx_item
    UNION ALL BY NAME SELECT * EXCLUDE (employee_code, order_id) FROM tx_document
    UNION ALL BY NAME SELECT * FROM tx_payment
    UNION ALL BY NAME SELECT * FROM tx_other
)
SELECT a.source_folder AS source_a, b.source_folder AS source_b, transaction_date, count(*) AS twins,
    min(transaction_id_unique) AS min_id, max(transaction_id_unique) AS max_id
FROM stored a JOIN stored b USING (
    transaction_id_unique, transaction_type, transaction_date, transaction_time, cash_register_code, document_number
)
WHERE a.source_folder < b.source_folder
GROUP BY source_a, source_b, transaction_date
