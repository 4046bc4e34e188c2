-- Counter balances that do not follow from the balance before.
WITH linked AS (
    SELECT *, lag(source_folder) OVER history AS previous_source,
        lag(transaction_id_unique) OVER history AS previous_id,
        lag(coalesce(value_after_changes, 0)::DECIMAL(28, 6)) OVER history + coalesce(change_amount, 0) AS expected_value,
        coalesce(value_after_changes, 0) AS reported_value
    FROM tx_other
    WHERE transaction_type = 57 AND counter_code IS NOT NULL AND source_folder <> 'local'
    WINDOW history AS (
        PARTITION BY counter_type_code, counter_code
        ORDER BY transaction_date + transaction_time::TIME NULLS FIRST, source_folder, transaction_id_unique
    )
)
SELECT source_folder, transaction_id_unique, counter_type_code, counter_code, previous_source, previous_id,
    expected_value, reported_value, reported_value - expected_value AS difference
FROM linked c
WHERE reported_value <> expected_value AND NOT (coalesce(change_amount, 0) = 0 AND EXISTS (
    SELECT 1
    FROM tx_other s
    WHERE s.transaction_type = 27 AND s.card_type = 1 AND s.new_card_status = 1
        AND s.card_number = c.card_or_client_code AND s.transaction_id_unique < c.transaction_id_unique
        AND s.source_folder = c.source_folder AND s.cash_register_code = c.cash_register_code
        AND s.document_number = c.document_number
))
