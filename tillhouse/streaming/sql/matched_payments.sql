-- The pairs of closing and payment once both streams are in.
WITH closings AS (
    SELECT *, transaction_date + transaction_time::TIME AS moment FROM tx_document WHERE transaction_type = 55
), payments AS (
    SELECT *, transaction_date + transaction_time::TIME AS moment FROM tx_payment WHERE transaction_type IN (36, 40)
)
SELECT source_folder, c.transaction_id_unique AS closing_id, p.transaction_type AS payment_type,
    p.transaction_id_unique AS payment_id, c.moment AS closed_at, coalesce(c.reserved_12, 0) AS total,
    coalesce(p.customer_amount_base_currency, 0) AS amount
FROM closings c JOIN payments p USING (source_folder, cash_register_code, document_number)
WHERE p.moment BETWEEN c.moment - INTERVAL 10 MINUTE AND c.moment
