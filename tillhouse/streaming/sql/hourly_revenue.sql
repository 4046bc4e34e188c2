-- What the hourly table holds once all document records are in.
SELECT source_folder, date_trunc('hour', transaction_date + transaction_time::TIME) AS hour_start,
    count(*) FILTER (WHERE transaction_type = 55) AS sale_count,
    count(*) FILTER (WHERE transaction_type = 56) AS cancellations,
    coalesce(sum(reserved_12) FILTER (WHERE transaction_type = 55), 0)::DECIMAL(28, 6) AS revenue
FROM tx_document
WHERE transaction_type IN (55, 56) AND operation_type = 0 AND hour_start IS NOT NULL
GROUP BY source_folder, hour_start
