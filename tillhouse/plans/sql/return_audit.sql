-- Each returned item against what its base sale was paid for it.
WITH completed AS (
    SELECT source_folder, cash_register_code, document_number,
        last(operation_type ORDER BY transaction_id_unique) AS operation,
        last(base_document_number ORDER BY transaction_id_unique) AS base_document_number
    FROM tx_document
    WHERE transaction_type IN (55, 56)
    GROUP BY ALL
    HAVING max(transaction_type) = 55
), held AS (
    SELECT source_folder, cash_register_code, document_number, item_identifier,
        abs(sum(coalesce(position_total_amount, 0))) AS amount
    FROM tx_item
    WHERE transaction_type IN (1, 11, 2, 12) AND item_identifier IS NOT NULL
    GROUP BY ALL
    HAVING sum(CASE WHEN transaction_type IN (1, 11) THEN 1 ELSE -1 END) > 0
), matched AS (
    SELECT r.source_folder, r.cash_register_code, r.document_number, h.item_identifier, r.base_document_number,
        h.amount AS refunded, sold.amount AS paid, base.document_number IS NOT NULL AS has_base,
        CASE WHEN sold.amount IS NOT NULL THEN sum(h.amount) OVER (
            PARTITION BY r.source_folder, r.cash_register_code, r.base_document_number, h.item_identifier
            ORDER BY r.document_number
        ) END AS refunded_so_far
    FROM completed r
    JOIN held h USING (source_folder, cash_register_code, document_number)
    LEFT JOIN completed base ON base.operation = 0 AND base.source_folder = r.source_folder
        AND base.cash_register_code = r.cash_register_code AND base.document_number = r.base_document_number
    LEFT JOIN held sold ON sold.item_identifier = h.item_identifier AND sold.source_folder = base.source_folder
        AND sold.cash_register_code = base.cash_register_code AND sold.document_number = base.document_number
    WHERE r.operation = 1
)
SELECT * EXCLUDE (has_base),
    CASE WHEN NOT has_base THEN 'no_base' WHEN paid IS NULL THEN 'not_sold'
        WHEN refunded_so_far > paid THEN 'over_refunded' ELSE 'ok' END AS status
FROM matched
