-- uses: feed
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS row_count,
       count(*) FILTER (row_kind = 'header') AS header_rows, count(*) FILTER (row_kind = 'line') AS line_rows,
       count(*) FILTER (row_kind = 'line' AND line_amount IS NULL) AS bad_amounts,
       count(line_amount) FILTER (row_kind = 'line' AND regexp_matches(order_line_amount, '[SoI]')) AS repaired_amounts,
       count(*) FILTER (row_kind = 'header' AND order_day IS NULL) AS bad_dates
FROM feed WHERE sent_at IS NOT NULL
GROUP BY ALL
