-- Daily VAT by rate.
WITH rates AS (
    SELECT source_folder, transaction_date,
        unnest(['0', '10', '20', 'none', '10/110', '20/120']) AS rate,
        unnest([vat_0_amount, vat_10_amount, vat_20_amount, no_vat_amount, vat_10_110_amount, vat_20_120_amount]) AS vat
    FROM tx_other
    WHERE transaction_type = 88
)
SELECT source_folder, transaction_date, rate,
    sum(nullif(coalesce(vat, 0), -1))::DECIMAL(28, 6) AS amount,
    count(*) FILTER (WHERE vat IS DISTINCT FROM -1) AS reported,
    count(*) FILTER (WHERE vat = -1) AS unsupported
FROM rates
GROUP BY source_folder, transaction_date, rate
