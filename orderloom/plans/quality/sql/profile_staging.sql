-- uses: feed
WITH cells AS (
    SELECT row_kind, column_name, value, nullif(value, '') AS filled,
           count(*) OVER (PARTITION BY row_kind, column_name, value) AS copies
    FROM (SELECT feed.row_kind, s.* EXCLUDE (src_seq, sent_at) FROM order_staging s JOIN feed USING (src_seq))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_kind)))
)
SELECT row_kind, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(value) - count(filled) AS empty_count, count(DISTINCT filled) AS distinct_count,
       max(length(filled))::INT AS max_length, any_value(filled ORDER BY copies DESC, filled) AS top_value
FROM cells
GROUP BY ALL
