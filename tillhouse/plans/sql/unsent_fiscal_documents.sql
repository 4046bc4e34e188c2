-- The spells in which a register's fiscal device held unsent documents.
WITH reports AS (
    SELECT *, transaction_date + transaction_time::TIME AS moment, unreported_docs_count::BIGINT AS unsent
    FROM tx_other
    WHERE transaction_type IN (60, 61, 63, 64) AND regexp_full_match(unreported_docs_count, '[0-9]{1,18}')
        AND cash_register_code IS NOT NULL AND transaction_date IS NOT NULL AND transaction_time IS NOT NULL
), linked AS (
    SELECT *, row_number() OVER history AS step, lead(moment) OVER history AS next_moment,
        lag(unsent, 1, 0) OVER history = 0 AS opens
    FROM reports
    WINDOW history AS (
        PARTITION BY source_folder, cash_register_code ORDER BY moment, transaction_id_unique, transaction_type
    )
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY source_folder, cash_register_code ORDER BY step) AS spell_no
    FROM linked
    WHERE unsent > 0
)
SELECT source_folder, cash_register_code, spell_no, min(moment) AS started_at,
    last(next_moment ORDER BY step) AS cleared_at, count(*) AS reports, max(unsent) AS peak_documents,
    max(transaction_date - earliest_unreported_doc_datetime) AS oldest_days,
    last(exchange_error_codes ORDER BY step) AS last_error_codes
FROM numbered
GROUP BY source_folder, cash_register_code, spell_no
