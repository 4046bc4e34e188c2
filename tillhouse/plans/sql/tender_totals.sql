-- Daily takings by means of payment.
WITH payments AS (
    SELECT *, payment_type_operation AS tender, coalesce(customer_amount_base_currency, 0) AS paid
    FROM tx_payment
    WHERE transaction_type IN (36, 40)
)
SELECT source_folder, transaction_date,
    sum(if(tender = 0, paid, 0))::DECIMAL(28, 6) AS cash,
    sum(if(tender = 1, paid, 0))::DECIMAL(28, 6) AS card,
    sum(if(tender = 3, paid, 0))::DECIMAL(28, 6) AS prepayment,
    sum(if(tender = 6, paid, 0))::DECIMAL(28, 6) AS gift_internal,
    sum(if(tender = 7, paid, 0))::DECIMAL(28, 6) AS custom,
    sum(if(tender = 8, paid, 0))::DECIMAL(28, 6) AS gift_external,
    sum(if(tender = 9, paid, 0))::DECIMAL(28, 6) AS card_cash_out,
    sum(if(tender IN (0, 1, 3, 6, 7, 8, 9), 0, paid))::DECIMAL(28, 6) AS other_tender,
    sum(paid)::DECIMAL(28, 6) AS total,
    count(*) AS payments
FROM payments
GROUP BY source_folder, transaction_date
