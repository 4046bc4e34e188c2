-- Each shop's ten best-selling items.
WITH completed AS (
    SELECT source_folder, cash_register_code, document_number FROM tx_document WHERE transaction_type = 55
    EXCEPT
    SELECT source_folder, cash_register_code, document_number FROM tx_document WHERE transaction_type = 56
), per_item AS (
    SELECT split_part(source_folder, '/', 1) AS kassa_code, item_identifier,
        sum(position_total_amount)::DECIMAL(28, 6) AS net_amount
    FROM tx_item JOIN completed USING (source_folder, cash_register_code, document_number)
    WHERE transaction_type IN (1, 11, 2, 12) AND operation_type = 0 AND item_identifier IS NOT NULL
    GROUP BY kassa_code, item_identifier
    HAVING net_amount > 0
)
SELECT kassa_code, row_number() OVER ranking AS position, item_identifier, net_amount,
    net_amount / sum(net_amount) OVER shop AS share,
    sum(net_amount) OVER ranking / sum(net_amount) OVER shop AS running_share
FROM per_item
WINDOW shop AS (PARTITION BY kassa_code), ranking AS (PARTITION BY kassa_code ORDER BY net_amount DESC, item_identifier)
QUALIFY position <= 10
