-- Cards grouped by being shown together: each card learns of every smaller card that reaches it.
WITH RECURSIVE shown AS (
    SELECT DISTINCT source_folder, transaction_id_unique,
        trim(unnest(string_split(customer_card_numbers, '|')), ' ') AS card
    FROM tx_document
    WHERE transaction_type = 55
), links AS (
    SELECT DISTINCT a.card, b.card AS other
    FROM shown a JOIN shown b USING (source_folder, transaction_id_unique)
    WHERE a.card <> '' AND b.card <> ''
), reach AS (
    SELECT card, card AS origin FROM links GROUP BY card HAVING card = min(other)
    UNION
    SELECT other, origin FROM reach JOIN links USING (card) WHERE origin < other
)
SELECT card, min(origin) AS group_card, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY card
