-- The records that break the default rules, as of 2025-03-10.
WITH stored AS (
    SELECT * EXCLUDE (employee_code) FROM tx_item
    UNION ALL BY NAME SELECT * EXCLUDE (employee_code, order_id) FROM tx_document
    UNION ALL BY NAME SELECT * FROM tx_payment
    UNION ALL BY NAME SELECT * FROM tx_other
), checks AS (
    SELECT table_name, source_folder, transaction_id_unique, unnest([
        ('date_not_future', 'transaction_date', transaction_date > DATE '2025-03-10'),
        ('required_fields', 'transaction_date', transaction_date IS NULL),
        ('required_fields', 'transaction_time', transaction_time IS NULL),
        ('required_fields', 'item_identifier', transaction_type IN (1, 11) AND item_identifier IS NULL),
        ('required_fields', 'position_total_amount', transaction_type IN (1, 11) AND position_total_amount IS NULL),
        ('amount_range', 'position_total_amount',
            transaction_type IN (1, 11) AND operation_type = 0 AND position_total_amount NOT BETWEEN 0 AND 100000)
    ]) AS test
    FROM stored
)
SELECT table_name, source_folder, transaction_id_unique, test[1] AS rule, test[2] AS column_name
FROM checks
WHERE test[3]
