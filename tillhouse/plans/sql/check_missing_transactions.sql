-- Where each reported id is stored.
WITH stored AS (
    SELECT * EXCLUDE (employee_code) FROM tx_item
    UNION ALL BY NAME SELECT * EXCLUDE (employee_code, order_id) FROM tx_document
    UNION ALL BY NAME SELECT * FROM tx_payment
    UNION ALL BY NAME SELECT * FROM tx_other
), probes AS (
    SELECT DISTINCT transaction_id_unique FROM audit_probes WHERE transaction_id_unique IS NOT NULL
), hits AS (
    SELECT transaction_id_unique, table_name, source_folder, transaction_date, transaction_time, transaction_type
    FROM stored SEMI JOIN probes USING (transaction_id_unique)
), bills AS (
    SELECT * FROM hits WHERE table_name = 'tx_bill_registration_21_23'
)
SELECT transaction_id_unique, 'bill' AS result, * EXCLUDE (transaction_id_unique) FROM bills
UNION ALL
SELECT transaction_id_unique, 'elsewhere', * EXCLUDE (transaction_id_unique)
FROM hits ANTI JOIN bills USING (transaction_id_unique)
QUALIFY row_number() OVER (PARTITION BY transaction_id_unique, table_name ORDER BY source_folder) = 1
UNION ALL
SELECT transaction_id_unique, 'missing', NULL, NULL, NULL, NULL, NULL
FROM probes ANTI JOIN hits USING (transaction_id_unique)
