-- Visits and spending per card.
WITH shown AS (
    SELECT DISTINCT source_folder, transaction_id_unique, transaction_date, reserved_12,
        trim(unnest(string_split(customer_card_numbers, '|')), ' ') AS card
    FROM tx_document
    WHERE transaction_type = 55 AND operation_type = 0
)
SELECT card, left(card, 1) IN ('@', '#', '$') AS is_phone, count(*) AS sale_count,
    coalesce(sum(reserved_12), 0)::DECIMAL(28, 6) AS revenue, count(DISTINCT source_folder) AS sources,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM shown
WHERE card <> ''
GROUP BY card
