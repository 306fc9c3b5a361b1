-- uses: feed
SELECT DISTINCT ON (order_ref, order_description, order_line_amount) *
FROM (
    SELECT order_ref, order_description, line_amount AS order_line_amount, src_seq, invoice_reference
    FROM feed WHERE row_kind = 'line' AND order_description IS NOT NULL AND line_amount IS NOT NULL
) ANTI JOIN order_lines USING (order_ref, order_description, order_line_amount)
ORDER BY src_seq
