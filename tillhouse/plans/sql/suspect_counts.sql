-- Banknote records that were reported by id, or are shop K1's of 2025-02-14.
SELECT source_folder, count(*) AS records
FROM tx_other
WHERE table_name = 'tx_bill_registration_21_23' AND (
    transaction_id_unique IN (SELECT transaction_id_unique FROM audit_probes)
    OR (transaction_date = DATE '2025-02-14' AND transaction_type = 21 AND starts_with(source_folder, 'K1/'))
)
GROUP BY source_folder
