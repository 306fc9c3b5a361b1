-- uses: feed
SELECT src_seq, order_ref, order_parent_ref, order_description, order_status, line_amount AS order_line_amount
FROM feed WHERE row_kind = 'line'
