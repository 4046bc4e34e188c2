-- Each card's status, validity and gift balance.
WITH history AS (
    SELECT *, row_number() OVER (
        ORDER BY transaction_date + transaction_time::TIME NULLS FIRST, source_folder, transaction_id_unique,
            transaction_type
    ) AS step
    FROM tx_other
    WHERE transaction_type IN (27, 57)
), cards AS (
    SELECT card_number, last(new_card_status ORDER BY step) AS code,
        coalesce(last(card_type ORDER BY step) = 1, false) AS is_gift,
        last(new_valid_to ORDER BY step) FILTER (WHERE new_valid_to IS NOT NULL) AS valid_to,
        count(*) AS status_changes, min(step) AS issued
    FROM history
    WHERE transaction_type = 27 AND card_number IS NOT NULL
    GROUP BY card_number
)
SELECT card_number,
    CASE code WHEN 0 THEN 'inactive' WHEN 1 THEN 'active' WHEN 2 THEN 'redeemed' ELSE 'unknown' END AS status,
    is_gift, valid_to, status_changes,
    (
        SELECT arg_max(coalesce(value_after_changes, 0), step)
        FROM history h
        WHERE c.is_gift AND h.transaction_type = 57 AND h.card_or_client_code = c.card_number AND h.step > c.issued
    ) AS balance
FROM cards c
