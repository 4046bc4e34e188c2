-- The cost of each promotion per source.
WITH discounts AS (
    SELECT *, coalesce(discount_amount_base, 0) AS amount
    FROM tx_other WHERE transaction_type IN (3, 15, 17, 35, 37, 38)
)
SELECT source_folder, promotion_code,
    sum(if(transaction_type IN (15, 17), amount, 0))::DECIMAL(28, 6) AS line_discount,
    sum(if(transaction_type IN (35, 37), amount, 0))::DECIMAL(28, 6) AS receipt_discount,
    sum(if(transaction_type = 38, amount, 0))::DECIMAL(28, 6) AS rounding,
    (line_discount + receipt_discount + rounding)::DECIMAL(28, 6) AS total_discount,
    count(*) FILTER (WHERE transaction_type = 3) AS special_prices,
    count(DISTINCT cash_register_code || '/' || document_number) AS documents
FROM discounts
GROUP BY source_folder, promotion_code
