-- Each document's original sale, found by walking down from the documents without a parent.
WITH RECURSIVE opened AS (
    SELECT source_folder, cash_register_code, document_number,
        first(base_document_number ORDER BY transaction_id_unique) AS base
    FROM tx_document
    WHERE transaction_type = 42 AND cash_register_code IS NOT NULL AND document_number IS NOT NULL
    GROUP BY source_folder, cash_register_code, document_number
), reached AS (
    SELECT d.source_folder, d.cash_register_code, d.document_number, d.document_number AS root, 0::BIGINT AS depth,
        CASE WHEN d.base IS NULL THEN 'rooted' ELSE 'dangling' END AS status
    FROM opened d
    ANTI JOIN opened p ON p.source_folder = d.source_folder AND p.cash_register_code = d.cash_register_code
        AND p.document_number = d.base
    UNION ALL
    SELECT d.source_folder, d.cash_register_code, d.document_number, p.root, p.depth + 1, p.status
    FROM opened d
    JOIN reached p ON p.source_folder = d.source_folder AND p.cash_register_code = d.cash_register_code
        AND p.document_number = d.base
)
SELECT source_folder, cash_register_code, document_number, root AS root_document_number, depth,
    coalesce(status, 'cyclic') AS status
FROM opened LEFT JOIN reached USING (source_folder, cash_register_code, document_number)
