-- uses: line_rows
SELECT * FROM line_rows ANTI JOIN order_lines USING (order_ref, order_description, order_line_amount)
WHERE order_description IS NOT NULL AND order_line_amount IS NOT NULL
