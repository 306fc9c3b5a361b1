-- uses: feed
SELECT src_seq, order_ref, order_day AS order_date, order_total AS order_total_amount, order_description, order_status
FROM feed WHERE row_kind = 'header'
