-- uses: line_rows
SELECT DISTINCT ON (order_ref, order_description, order_line_amount) *
FROM line_rows WHERE order_description IS NOT NULL AND order_line_amount IS NOT NULL
ORDER BY src_seq
