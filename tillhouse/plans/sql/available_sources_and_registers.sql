-- The sources and register codes that have registrations.
SELECT 'source' AS kind, row_number() OVER (ORDER BY source_folder) AS position, source_folder,
    NULL::BIGINT AS cash_register_code, count(*) OVER () AS kind_count
FROM (SELECT DISTINCT source_folder FROM tx_item WHERE transaction_type IN (1, 11))
UNION ALL
SELECT 'register', row_number() OVER (ORDER BY cash_register_code NULLS LAST), NULL, cash_register_code,
    count(*) OVER ()
FROM (SELECT DISTINCT cash_register_code FROM tx_item WHERE transaction_type IN (1, 11))
