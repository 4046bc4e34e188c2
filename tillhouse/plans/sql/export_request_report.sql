-- The answer to every export request.
WITH stored AS (
    SELECT source_folder, transaction_date FROM tx_item
    UNION ALL SELECT source_folder, transaction_date FROM tx_document
    UNION ALL SELECT source_folder, transaction_date FROM tx_payment
    UNION ALL SELECT source_folder, transaction_date FROM tx_other
), requests AS (
    SELECT *, CASE WHEN regexp_full_match(requested_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN try_cast(requested_date AS DATE) END AS export_date
    FROM export_requests
), counted AS (
    SELECT request_seq, source_selector, export_date, requested_at, count(source_folder) AS records
    FROM requests LEFT JOIN stored ON transaction_date = export_date
        AND CASE WHEN contains(source_selector, '/') THEN source_folder = source_selector
        ELSE starts_with(source_folder, source_selector || '/') END
    GROUP BY request_seq, source_selector, export_date, requested_at
)
SELECT request_seq,
    CASE
        WHEN coalesce(source_selector, '') = '' THEN 'invalid_source_folder'
        WHEN export_date IS NULL OR export_date > requested_at::DATE THEN 'invalid_date'
        WHEN records = 0 THEN 'not_found'
        ELSE 'sent'
    END AS outcome,
    CASE WHEN outcome = 'sent' THEN 'kassa_' || replace(source_selector, '/', '_') || '_' || export_date || '.txt' END
        AS file_name,
    CASE WHEN outcome = 'sent' THEN records ELSE 0 END AS rows_written
FROM counted
