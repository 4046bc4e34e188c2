-- Sales that disagree with their lines, payments or printer.
WITH sales AS (
    SELECT source_folder, cash_register_code, document_number,
        arg_max(coalesce(reserved_12, 0), transaction_id_unique) AS total
    FROM tx_document
    WHERE transaction_type = 55 AND operation_type = 0
    GROUP BY source_folder, cash_register_code, document_number
), lines AS (
    SELECT source_folder, cash_register_code, document_number,
        sum(coalesce(position_total_amount, 0))::DECIMAL(28, 6) AS item_total
    FROM tx_item
    WHERE transaction_type IN (1, 11, 2, 12)
    GROUP BY ALL
    HAVING bool_or(transaction_type IN (1, 11))
), payments AS (
    SELECT source_folder, cash_register_code, document_number, sum(customer_amount_base_currency) AS paid
    FROM tx_payment
    WHERE transaction_type IN (36, 40)
    GROUP BY ALL
), prepayments AS (
    SELECT source_folder, cash_register_code, document_number, sum(prepayment_amount) AS prepaid
    FROM tx_other
    WHERE transaction_type = 34
    GROUP BY ALL
), printed AS (
    SELECT source_folder, cash_register_code, document_number,
        sum(coalesce(reserved_12, 0))::DECIMAL(28, 6) AS printed_total
    FROM tx_document
    WHERE transaction_type = 45
    GROUP BY ALL
), totals AS (
    SELECT source_folder, cash_register_code, document_number, total, item_total,
        (coalesce(paid, 0) + coalesce(prepaid, 0))::DECIMAL(28, 6) AS paid_total, printed_total
    FROM sales
    JOIN lines USING (source_folder, cash_register_code, document_number)
    LEFT JOIN payments USING (source_folder, cash_register_code, document_number)
    LEFT JOIN prepayments USING (source_folder, cash_register_code, document_number)
    LEFT JOIN printed USING (source_folder, cash_register_code, document_number)
)
SELECT *, list_concat(
    if(item_total <> total, ['items'], []),
    if(paid_total <> total, ['payments'], []),
    CASE WHEN printed_total IS NULL THEN ['not_printed'] WHEN printed_total <> total THEN ['printer'] ELSE [] END
) AS problems
FROM totals
WHERE len(problems) > 0
