-- Revenue of the chain, each shop, each source and each source's day.
WITH sales AS (
    SELECT split_part(source_folder, '/', 1) AS kassa_code, source_folder, transaction_date,
        coalesce(reserved_12, 0) AS total
    FROM tx_document
    WHERE transaction_type = 55 AND operation_type = 0
), levels AS (
    SELECT 'day' AS level, * FROM sales
    UNION ALL SELECT 'source', kassa_code, source_folder, NULL, total FROM sales
    UNION ALL SELECT 'kassa', kassa_code, NULL, NULL, total FROM sales
    UNION ALL SELECT 'chain', NULL, NULL, NULL, total FROM sales
)
SELECT level, kassa_code, source_folder, transaction_date, count(*) AS sale_count,
    sum(total)::DECIMAL(28, 6) AS revenue, sum(total)::DOUBLE / count(*) AS average_sale
FROM levels
GROUP BY level, kassa_code, source_folder, transaction_date
