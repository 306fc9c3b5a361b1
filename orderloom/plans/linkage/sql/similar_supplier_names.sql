-- DuckDB counts edits in bytes, so every character is first mapped to a byte. That covers 127 distinct characters.
WITH names AS (SELECT DISTINCT upper(trim(supplier_name, ' ')) AS name FROM suppliers),
alphabet AS (
    SELECT string_agg(letter, '' ORDER BY code) AS letters, string_agg(chr(code::INT), '' ORDER BY code) AS bytes
    FROM (
        SELECT letter, row_number() OVER () AS code
        FROM (SELECT DISTINCT unnest(string_split(name, '')) AS letter FROM names WHERE name <> '')
    )
), coded AS (
    SELECT name, translate(name, letters, bytes) AS code FROM names, alphabet
)
SELECT a.name AS name_a, b.name AS name_b, levenshtein(a.code, b.code)::INT AS distance
FROM coded a JOIN coded b ON a.name < b.name AND abs(length(a.code) - length(b.code)) <= 2
WHERE distance <= 2
