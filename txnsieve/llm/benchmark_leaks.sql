-- Per document, its words inside any ten consecutive words of a benchmark item, or inside a whole shorter item.
WITH texts AS (SELECT doc_id, {{words_of_text}} AS words FROM documents),
items AS (
    SELECT row_number() OVER () AS item, item_id::VARCHAR AS item_id, {{words_of_text}} AS words FROM benchmark
),
item_words AS (
    SELECT item, item_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM items
),
windows AS (
    SELECT item_id, least(n_words, 10) AS width,
        string_agg(word, ' ') OVER (PARTITION BY item ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS passage
    FROM item_words
    QUALIFY place + width - 1 <= n_words
),
text_words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
passages AS (
    SELECT doc_id, place, width, string_agg(word, ' ') OVER onwards AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM text_words)
    WINDOW onwards AS (PARTITION BY doc_id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM passages JOIN windows USING (width, passage)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
