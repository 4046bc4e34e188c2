-- Distributed amounts that do not add up to their originals.
WITH pairs (original_type, distribution_type) AS (
    VALUES (35, 85), (37, 87), (32, 82), (33, 83), (34, 84), (36, 86), (40, 43)
), amounts AS (
    SELECT source_folder, cash_register_code, document_number, transaction_type, customer_amount_base_currency AS amount
    FROM tx_payment
    UNION ALL
    SELECT source_folder, cash_register_code, document_number, transaction_type, CASE
        WHEN transaction_type IN (35, 85, 37, 87) THEN discount_amount_base
        WHEN transaction_type IN (34, 84) THEN prepayment_amount
        ELSE payment_amount
    END
    FROM tx_other
)
SELECT source_folder, cash_register_code, document_number, original_type::BIGINT AS original_type,
    coalesce(sum(amount) FILTER (WHERE transaction_type = original_type), 0)::DECIMAL(28, 6) AS original_amount,
    coalesce(sum(amount) FILTER (WHERE transaction_type = distribution_type), 0)::DECIMAL(28, 6) AS distributed_amount,
    (original_amount - distributed_amount)::DECIMAL(28, 6) AS difference
FROM amounts JOIN pairs ON transaction_type IN (original_type, distribution_type)
WHERE cash_register_code IS NOT NULL AND document_number IS NOT NULL
GROUP BY source_folder, cash_register_code, document_number, pairs.original_type
HAVING difference <> 0
