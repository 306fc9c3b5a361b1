-- uses: folded_documents
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT entry, concat_ws(' ', word, lead(word, 1) OVER in_text, lead(word, 2) OVER in_text) AS shingle
    FROM (SELECT entry, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM folded_documents)
    WINDOW in_text AS (PARTITION BY entry ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
), sizes AS MATERIALIZED (
    SELECT entry, doc_id, count(shingle) AS size FROM folded_documents LEFT JOIN shingles USING (entry) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.entry AS one, b.entry AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.entry = one JOIN sizes b ON b.entry = other
    WHERE 100 * shared >= 90 * (a.size + b.size - shared)
), reached(entry, other) AS (
    SELECT entry, entry FROM sizes
    UNION
    SELECT r.entry, l.other FROM reached r JOIN links l ON l.one = r.other
)
SELECT own.doc_id, own.size AS n_shingles, min(far.doc_id) AS component_id, count(*) AS component_size
FROM reached r JOIN sizes own ON own.entry = r.entry JOIN sizes far ON far.entry = r.other
GROUP BY own.entry, own.doc_id, own.size
