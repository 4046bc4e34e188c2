-- The registrations of register 1 on 2025-02-14, in time order.
SELECT source_folder, transaction_id_unique,
    row_number() OVER (
        ORDER BY transaction_time NULLS LAST, document_number NULLS LAST, source_folder, transaction_id_unique
    ) AS position,
    transaction_time, document_number, item_identifier, quantity, position_total_amount
FROM tx_item
WHERE transaction_type IN (1, 11) AND cash_register_code = 1 AND transaction_date = DATE '2025-02-14'
