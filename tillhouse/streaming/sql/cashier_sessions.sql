-- The sessions once all document records are in.
WITH sales AS (
    SELECT source_folder, cashier_code, transaction_date + transaction_time::TIME AS moment,
        coalesce(reserved_12, 0) AS total
    FROM tx_document
    WHERE transaction_type = 55 AND operation_type = 0 AND cashier_code IS NOT NULL AND moment IS NOT NULL
), paused AS (
    SELECT *, moment > lag(moment) OVER (PARTITION BY source_folder, cashier_code ORDER BY moment) + INTERVAL 30 MINUTE
        AS after_pause
    FROM sales
), numbered AS (
    SELECT *,
        count(*) FILTER (WHERE after_pause) OVER (PARTITION BY source_folder, cashier_code ORDER BY moment) AS spell
    FROM paused
)
SELECT source_folder, cashier_code, min(moment) AS first_sale_at, max(moment) AS last_sale_at, count(*) AS sale_count,
    sum(total)::DECIMAL(28, 6) AS revenue
FROM numbered
GROUP BY source_folder, cashier_code, spell
