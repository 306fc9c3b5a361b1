-- uses: folded_documents
WITH texts AS MATERIALIZED (
    SELECT entry, doc_id, regexp_extract_all(folded, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM folded_documents
), items AS (
    SELECT item_id::VARCHAR AS item,
           regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), windows AS MATERIALIZED (
    SELECT item, least(len(words), 10) AS width,
           unnest([array_to_string(words[i : i + 9], ' ') FOR i IN generate_series(1, greatest(len(words) - 9, 1))])
               AS phrase
    FROM items WHERE len(words) > 0
), placed AS (
    SELECT entry, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts
), ahead AS (
    SELECT entry, start,
           list(word) OVER (PARTITION BY entry ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed
), hits AS (
    SELECT entry, item, unnest(range(start, start + width)) AS place
    FROM (SELECT *, array_to_string(words[:width], ' ') AS phrase FROM ahead, (SELECT DISTINCT width FROM windows))
    JOIN windows USING (phrase, width)
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, places IS NOT NULL AS contaminated
FROM texts LEFT JOIN (
    SELECT entry, count(DISTINCT place) AS places, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY entry
) USING (entry)
