-- uses: line_rows, invoiced_rows
SELECT src_seq, invoice_reference, min(order_line_id) AS order_line_id
FROM line_rows JOIN invoiced_rows USING (src_seq)
JOIN order_lines USING (order_ref, order_description, order_line_amount)
GROUP BY ALL
