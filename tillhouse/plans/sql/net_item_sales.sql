-- Quantity and revenue per source, day and item.
WITH completed AS (
    SELECT source_folder, cash_register_code, document_number FROM tx_document WHERE transaction_type = 55
    EXCEPT
    SELECT source_folder, cash_register_code, document_number FROM tx_document WHERE transaction_type = 56
)
SELECT source_folder, transaction_date, item_identifier,
    count(*) FILTER (WHERE transaction_type IN (1, 11)) AS registrations,
    count(*) FILTER (WHERE transaction_type IN (2, 12)) AS voids,
    coalesce(sum(CASE WHEN transaction_type IN (1, 11) THEN quantity ELSE -abs(quantity) END), 0)::DECIMAL(28, 6)
        AS net_quantity,
    coalesce(sum(position_total_amount), 0)::DECIMAL(28, 6) AS net_amount
FROM tx_item JOIN completed USING (source_folder, cash_register_code, document_number)
WHERE transaction_type IN (1, 11, 2, 12) AND operation_type = 0
GROUP BY source_folder, transaction_date, item_identifier
