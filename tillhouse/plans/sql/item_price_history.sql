-- The periods in which each source charged one price for an item.
WITH lines AS (
    SELECT source_folder, item_identifier, transaction_id_unique AS id, price_without_discounts AS price,
        transaction_date + transaction_time::TIME AS sold_at
    FROM tx_item
    WHERE transaction_type = 11 AND operation_type = 0 AND item_identifier IS NOT NULL AND price > 0
        AND sold_at IS NOT NULL
), compared AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY source_folder, item_identifier ORDER BY sold_at, id)
        AS opens
    FROM lines
), periods AS (
    SELECT source_folder, item_identifier, period_no, price, min(sold_at) AS valid_from, count(*) AS registrations
    FROM (
        SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY source_folder, item_identifier ORDER BY sold_at, id)
            AS period_no
        FROM compared
    )
    GROUP BY source_folder, item_identifier, period_no, price
)
SELECT source_folder, item_identifier, period_no, price, lag(price) OVER in_order AS previous_price, valid_from,
    lead(valid_from) OVER in_order AS valid_to, registrations
FROM periods
WINDOW in_order AS (PARTITION BY source_folder, item_identifier ORDER BY period_no)
