-- Each shift's software totals against the fiscal device's.
WITH shifts AS (
    SELECT source_folder, cash_register_code, shift_number,
        arg_max(coalesce(shift_revenue, 0), id) FILTER (WHERE transaction_type = 61) AS software_revenue,
        arg_max(coalesce(shift_revenue, 0), id) FILTER (WHERE transaction_type = 63) AS fiscal_revenue,
        arg_max(coalesce(shift_income_total, 0), id) FILTER (WHERE transaction_type = 61) AS software_income,
        arg_max(coalesce(shift_income_total, 0), id) FILTER (WHERE transaction_type = 63) AS fiscal_income,
        coalesce(sum(abs(amount_base)) FILTER (WHERE transaction_type = 50), 0)::DECIMAL(28, 6) AS cash_in,
        coalesce(sum(abs(amount_base)) FILTER (WHERE transaction_type = 51), 0)::DECIMAL(28, 6) AS cash_out
    FROM (SELECT *, transaction_id_unique AS id FROM tx_other)
    WHERE transaction_type IN (50, 51, 61, 62, 63) AND cash_register_code IS NOT NULL AND shift_number IS NOT NULL
    GROUP BY source_folder, cash_register_code, shift_number
)
SELECT *, CASE
    WHEN software_revenue = fiscal_revenue AND software_income = fiscal_income THEN 'ok'
    WHEN software_revenue IS NOT NULL AND fiscal_revenue IS NOT NULL THEN 'mismatch'
    WHEN software_revenue IS NOT NULL THEN 'no_fiscal_report'
    WHEN fiscal_revenue IS NOT NULL THEN 'no_software_close'
    ELSE 'not_closed'
END AS status
FROM shifts
