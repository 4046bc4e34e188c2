-- What the reported repairs change in the banknote records.
WITH repairs AS (
    SELECT transaction_id_unique, new_document_info
    FROM audit_probes
    WHERE transaction_id_unique IS NOT NULL AND new_document_info IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id_unique ORDER BY probe_seq DESC) = 1
), bills AS (
    SELECT * FROM tx_other WHERE table_name = 'tx_bill_registration_21_23'
)
SELECT transaction_id_unique, source_folder, 'updated' AS result, document_info AS old_value,
    nullif(new_document_info, '') AS new_value
FROM repairs JOIN bills USING (transaction_id_unique)
UNION ALL
SELECT transaction_id_unique, NULL, 'not_found', NULL, NULL FROM repairs ANTI JOIN bills USING (transaction_id_unique)
