-- Declared totals per print group against item and tax lines.
WITH declared AS (
    SELECT source_folder, cash_register_code, document_number, coalesce(document_print_group_code, 0) AS print_group,
        sum(coalesce(reserved_12, 0))::DECIMAL(28, 6) AS declared_total
    FROM tx_document
    WHERE transaction_type = 49
    GROUP BY ALL
), items AS (
    SELECT source_folder, cash_register_code, document_number, coalesce(print_group_code, 0) AS print_group,
        sum(coalesce(position_total_amount, 0))::DECIMAL(28, 6) AS item_total
    FROM tx_item
    WHERE transaction_type IN (1, 11, 2, 12)
    GROUP BY ALL
), taxes AS (
    SELECT source_folder, cash_register_code, document_number, coalesce(print_group_code, 0) AS print_group,
        sum(coalesce(total_amount_base_with_discounts, 0))::DECIMAL(28, 6) AS taxed_total
    FROM tx_other
    WHERE transaction_type IN (4, 14)
    GROUP BY ALL
), groups AS (
    SELECT *
    FROM declared
    FULL JOIN items USING (source_folder, cash_register_code, document_number, print_group)
    FULL JOIN taxes USING (source_folder, cash_register_code, document_number, print_group)
)
SELECT *, CASE
    WHEN declared_total IS NULL THEN 'undeclared'
    WHEN item_total IS NULL THEN 'no_items'
    WHEN item_total <> declared_total OR coalesce(taxed_total, declared_total) <> declared_total THEN 'mismatch'
    ELSE 'ok'
END AS status
FROM groups
SEMI JOIN (SELECT * FROM tx_document WHERE transaction_type = 55)
    USING (source_folder, cash_register_code, document_number)
