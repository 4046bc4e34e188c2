-- Receipts and revenue credited to each employee.
WITH sales AS (
    SELECT source_folder, cash_register_code, document_number,
        arg_max(coalesce(reserved_12, 0), transaction_id_unique) AS total
    FROM tx_document
    WHERE transaction_type = 55 AND operation_type = 0
    GROUP BY source_folder, cash_register_code, document_number
), credits AS (
    SELECT source_folder, employee_code, total, transaction_type,
        row_number() OVER (PARTITION BY source_folder, cash_register_code, document_number, employee_code) = 1
            AS is_first
    FROM tx_other JOIN sales USING (source_folder, cash_register_code, document_number)
    WHERE transaction_type IN (26, 29) AND employee_code IS NOT NULL
)
SELECT source_folder, employee_code, count(*) FILTER (WHERE is_first) AS documents,
    count(*) FILTER (WHERE transaction_type = 29) AS credited_lines,
    (sum(total) FILTER (WHERE is_first))::DECIMAL(28, 6) AS revenue
FROM credits
GROUP BY source_folder, employee_code
