-- One row per receipt, linked to its base receipt.
WITH papers AS (
    SELECT *, transaction_date + transaction_time::TIME AS moment
    FROM tx_document
    WHERE cash_register_code IS NOT NULL AND document_number IS NOT NULL
), openings AS (
    SELECT * FROM papers WHERE transaction_type = 42
    QUALIFY row_number() OVER (
        PARTITION BY source_folder, cash_register_code, document_number ORDER BY transaction_id_unique
    ) = 1
), endings AS (
    SELECT * FROM papers WHERE transaction_type IN (55, 56, 58)
    QUALIFY row_number() OVER (
        PARTITION BY source_folder, cash_register_code, document_number
        ORDER BY transaction_id_unique DESC, transaction_type DESC
    ) = 1
), lines AS (
    SELECT source_folder, cash_register_code, document_number,
        count(*) FILTER (WHERE transaction_type IN (1, 11)) - count(*) FILTER (WHERE transaction_type IN (2, 12)) AS net
    FROM tx_item
    GROUP BY source_folder, cash_register_code, document_number
), receipts AS (
    SELECT source_folder, cash_register_code, document_number,
        CASE e.transaction_type WHEN 55 THEN 'closed' WHEN 56 THEN 'cancelled'
            WHEN 58 THEN 'non_financial' ELSE 'open' END
            AS status,
        o.moment AS opened_at,
        e.moment AS ended_at,
        CASE WHEN status = 'open' THEN o.operation_type ELSE e.operation_type END AS operation_type,
        CASE WHEN e.transaction_type IN (55, 56) THEN coalesce(e.reserved_12, 0) END AS total,
        coalesce(net, 0) AS net_lines,
        CASE WHEN status = 'open' THEN o.base_document_number ELSE e.base_document_number END AS base_document_number
    FROM openings o
    FULL JOIN endings e USING (source_folder, cash_register_code, document_number)
    LEFT JOIN lines USING (source_folder, cash_register_code, document_number)
)
SELECT r.*, b.total AS base_total
FROM receipts r
LEFT JOIN receipts b ON b.source_folder = r.source_folder AND b.cash_register_code = r.cash_register_code
    AND b.document_number = r.base_document_number
