SELECT row_number() OVER (ORDER BY doc_id, text) AS entry, doc_id, folded,
       regexp_extract_all(folded, '[^\x20\x09-\x0D]+') AS words
FROM (
    SELECT *, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM documents
)
