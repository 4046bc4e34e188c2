-- Products: the identifiers that case, spaces and shared barcodes unite.
WITH RECURSIVE lines AS (
    SELECT *, lower(trim(item_identifier, ' ')) AS name, registration_barcode AS barcode
    FROM tx_item
    WHERE transaction_type IN (1, 11)
), pairs AS (
    SELECT DISTINCT name, barcode FROM lines WHERE name IS NOT NULL
), reach(name, other) AS (
    SELECT name, name FROM pairs
    UNION
    SELECT reach.name, b.name FROM reach JOIN pairs a ON a.name = reach.other JOIN pairs b USING (barcode)
), by_name AS (
    SELECT name, min(other) AS product FROM reach GROUP BY name
), by_barcode AS (
    SELECT DISTINCT barcode, product FROM pairs JOIN by_name USING (name)
), placed AS (
    SELECT lines.*, coalesce(by_name.product, by_barcode.product) AS product
    FROM lines LEFT JOIN by_name USING (name) LEFT JOIN by_barcode USING (barcode)
), counted AS (
    SELECT *, count(item_identifier) OVER (PARTITION BY product, item_identifier) AS same_identifier,
        count(article_sku) OVER (PARTITION BY product, article_sku) AS same_sku
    FROM placed
    WHERE product IS NOT NULL
)
SELECT first(item_identifier ORDER BY same_identifier DESC, item_identifier) AS item_identifier,
    list_sort(list_distinct(list(item_identifier))) AS spellings,
    list_sort(list_distinct(list(barcode))) AS barcodes,
    first(article_sku ORDER BY same_sku DESC, article_sku) AS article_sku,
    count(*) AS registrations, count(DISTINCT source_folder) AS sources,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM counted
GROUP BY product
