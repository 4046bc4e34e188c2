-- The change in each drawer between interim reports, against the cash moved in between.
WITH reports AS (
    SELECT source_folder, transaction_id_unique, cash_register_code,
        lag(transaction_id_unique) OVER register AS previous_id,
        coalesce(cash_in_drawer, 0)::DECIMAL(28, 6) - coalesce(lag(cash_in_drawer) OVER register, 0) AS change
    FROM tx_other
    WHERE transaction_type = 60 AND cash_register_code IS NOT NULL
    WINDOW register AS (PARTITION BY source_folder, cash_register_code ORDER BY transaction_id_unique)
    QUALIFY previous_id IS NOT NULL
), flows AS (
    SELECT source_folder, cash_register_code, transaction_id_unique AS id, customer_amount_base_currency AS amount
    FROM tx_payment WHERE transaction_type = 40 AND payment_type_operation = 0
    UNION ALL SELECT source_folder, cash_register_code, transaction_id_unique, -cash_out_amount
    FROM tx_payment WHERE transaction_type = 40
    UNION ALL SELECT source_folder, cash_register_code, transaction_id_unique, abs(amount_base)
    FROM tx_other WHERE transaction_type = 50
    UNION ALL SELECT source_folder, cash_register_code, transaction_id_unique, -abs(amount_base)
    FROM tx_other WHERE transaction_type = 51
)
SELECT r.source_folder, transaction_id_unique, r.cash_register_code, previous_id,
    change::DECIMAL(28, 6) AS drawer_change, coalesce(sum(amount), 0)::DECIMAL(28, 6) AS cash_flow,
    (drawer_change - cash_flow)::DECIMAL(28, 6) AS unexplained
FROM reports r
LEFT JOIN flows f ON f.source_folder = r.source_folder AND f.cash_register_code = r.cash_register_code
    AND f.id > previous_id AND f.id < transaction_id_unique
GROUP BY r.source_folder, transaction_id_unique, r.cash_register_code, previous_id, change
