-- The registrations from 2025-02-24 onwards.
SELECT source_folder, transaction_id_unique, transaction_date,
    transaction_time, document_number, item_identifier, quantity, position_total_amount
FROM tx_item
WHERE transaction_type IN (1, 11) AND transaction_date >= DATE '2025-02-24'
