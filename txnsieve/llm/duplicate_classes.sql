-- Every document's class: the texts that chains of a weighted Jaccard similarity of 0.8 over five-word shingles reach.
WITH RECURSIVE texts AS (SELECT min(doc_id) AS node, coalesce(text, '') AS text FROM documents GROUP BY 2),
text_words AS (
    SELECT node, greatest(len(words) - 4, 1) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT node, {{words_of_text}} AS words FROM texts)
),
shingles AS (
    SELECT node, size,
        string_agg(word, ' ') OVER (PARTITION BY node ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM text_words
    QUALIFY place <= size
),
bags AS (SELECT node, size, shingle, count(*) AS uses FROM shingles GROUP BY ALL),
pairs AS (
    SELECT one.node, two.node AS other, one.size + two.size AS sizes, sum(least(one.uses, two.uses)) AS shared
    FROM bags AS one JOIN bags AS two USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (SELECT node, other FROM pairs WHERE shared >= 0.8 * (sizes - shared)),
reached (node, other) AS (
    SELECT node, node FROM texts
    UNION
    SELECT reached.node, links.other FROM reached JOIN links ON links.node = reached.other
),
classes AS (SELECT node, min(other) AS class_id FROM reached GROUP BY node)
SELECT doc_id, class_id, count(*) OVER (PARTITION BY class_id) AS class_size, doc_id = class_id AS keep
FROM documents JOIN texts ON texts.text = coalesce(documents.text, '') JOIN classes USING (node)
