-- Each bonus counter's movements with its running balance.
WITH movements AS (
    SELECT *, coalesce(CASE transaction_type
        WHEN 9 THEN abs(bonus_amount) WHEN 10 THEN -abs(bonus_amount)
        WHEN 32 THEN -abs(payment_amount) WHEN 33 THEN abs(payment_amount)
    END, 0) AS change
    FROM tx_other
    WHERE transaction_type IN (9, 10, 32, 33) AND counter_code IS NOT NULL
)
SELECT source_folder, transaction_id_unique, transaction_type, counter_type_code, counter_code, change,
    if(transaction_type = 10, coalesce(reserved_20, 0), 0) AS expired,
    sum(change) OVER (
        PARTITION BY counter_type_code, counter_code
        ORDER BY transaction_date + transaction_time::TIME NULLS FIRST, source_folder, transaction_id_unique,
            transaction_type
    )::DECIMAL(28, 6) AS balance
FROM movements
