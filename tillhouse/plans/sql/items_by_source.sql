-- The registrations of each requested selector and day, in time order.
WITH requests AS (
    SELECT *, CASE WHEN regexp_full_match(requested_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN try_cast(requested_date AS DATE) END AS export_date
    FROM export_requests
), wanted AS (
    SELECT DISTINCT source_selector, export_date
    FROM requests
    WHERE source_selector <> '' AND export_date <= requested_at::DATE
)
SELECT source_selector, transaction_date,
    row_number() OVER (
        PARTITION BY source_selector, transaction_date
        ORDER BY transaction_time NULLS LAST, document_number NULLS LAST, source_folder, transaction_id_unique
    ) AS position,
    source_folder, transaction_id_unique,
    transaction_time, document_number, item_identifier, quantity, position_total_amount
FROM wanted JOIN tx_item ON transaction_date = export_date
    AND CASE WHEN contains(source_selector, '/') THEN source_folder = source_selector
        ELSE starts_with(source_folder, source_selector || '/') END
WHERE transaction_type IN (1, 11)
