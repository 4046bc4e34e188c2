-- Marked goods sold again without a return.
WITH completed AS (
    SELECT source_folder, cash_register_code, document_number FROM tx_document WHERE transaction_type = 55
    EXCEPT
    SELECT source_folder, cash_register_code, document_number FROM tx_document WHERE transaction_type = 56
), lines AS (
    SELECT *, if(transaction_type IN (1, 11), 1, -1) AS units
    FROM tx_item JOIN completed USING (source_folder, cash_register_code, document_number)
    WHERE transaction_type IN (1, 11, 2, 12) AND marking_code IS NOT NULL AND source_folder <> 'local'
)
SELECT marking_code, sum(if(operation_type = 0, units, 0))::BIGINT AS sold,
    sum(if(operation_type = 0, 0, units))::BIGINT AS returned, count(DISTINCT source_folder) AS sources,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM lines
GROUP BY marking_code
HAVING sold - returned >= 2
