-- Each item line with its receipt's closing and cards, its discounts, promotions and employee.
WITH closings AS (
    SELECT source_folder, cash_register_code, document_number, transaction_date + transaction_time::TIME AS closed_at,
        list_sort(list_distinct([
            trim(piece, ' ') FOR piece IN string_split(coalesce(customer_card_numbers, ''), '|')
            IF trim(piece, ' ') <> ''
        ])) AS cards
    FROM tx_document
    ANTI JOIN (FROM tx_document WHERE transaction_type = 56) USING (source_folder, cash_register_code, document_number)
    WHERE transaction_type = 55
    QUALIFY row_number() OVER (
        PARTITION BY source_folder, cash_register_code, document_number ORDER BY transaction_id_unique DESC) = 1
), owned AS (
    SELECT other.*, (
        SELECT max(item.transaction_id_unique)
        FROM tx_item item
        WHERE item.transaction_type IN (1, 11) AND item.source_folder = other.source_folder
            AND item.cash_register_code = other.cash_register_code AND item.document_number = other.document_number
            AND item.transaction_id_unique < other.transaction_id_unique
    ) AS line
    FROM tx_other other
    WHERE transaction_type IN (3, 15, 17, 29)
), details AS (
    SELECT source_folder AS source, line,
        last(special_price ORDER BY transaction_id_unique) FILTER (WHERE transaction_type = 3) AS special_price,
        last(employee_code ORDER BY transaction_id_unique) FILTER (WHERE transaction_type = 29) AS credited_employee,
        sum(discount_amount_base) FILTER (WHERE transaction_type IN (15, 17)) AS discount,
        list_sort(list_distinct(list(promotion_code) FILTER (WHERE transaction_type <> 29))) AS codes
    FROM owned
    GROUP BY source_folder, line
)
SELECT source_folder, transaction_id_unique, transaction_type, cash_register_code, document_number, operation_type,
    item_identifier, quantity, position_total_amount, closed_at, cards, special_price, credited_employee,
    coalesce(discount, 0)::DECIMAL(28, 6) AS line_discount, coalesce(codes, []) AS promotion_codes
FROM tx_item
JOIN closings USING (source_folder, cash_register_code, document_number)
LEFT JOIN details ON source = source_folder AND line = if(transaction_type IN (1, 11), transaction_id_unique, NULL)
WHERE transaction_type IN (1, 11, 2, 12)
