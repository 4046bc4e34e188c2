-- Records per type in each requested export.
WITH stored AS (
    SELECT source_folder, transaction_date, transaction_type FROM tx_item
    UNION ALL SELECT source_folder, transaction_date, transaction_type FROM tx_document
    UNION ALL SELECT source_folder, transaction_date, transaction_type FROM tx_payment
    UNION ALL SELECT source_folder, transaction_date, transaction_type FROM tx_other
), requests AS (
    SELECT *, CASE WHEN regexp_full_match(requested_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN try_cast(requested_date AS DATE) END AS export_date
    FROM export_requests
), wanted AS (
    SELECT DISTINCT source_selector, export_date
    FROM requests
    WHERE source_selector <> '' AND export_date <= requested_at::DATE
)
SELECT source_selector, export_date, transaction_type, count(*) AS records
FROM wanted JOIN stored ON transaction_date = export_date
    AND CASE WHEN contains(source_selector, '/') THEN source_folder = source_selector
        ELSE starts_with(source_folder, source_selector || '/') END
GROUP BY source_selector, export_date, transaction_type
