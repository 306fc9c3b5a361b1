-- uses: migrate_lines, migrate_payments
WITH loaded AS (SELECT order_line_id, order_ref, order_description, order_line_amount AS line_amount FROM migrate_lines)
SELECT DISTINCT ON (order_ref, order_description, line_amount, invoice_reference)
       order_line_id, invoice_reference, src_seq, invoice_day AS invoice_date, invoice_status,
       booked_amount AS invoice_amount
FROM fit_lines
JOIN loaded USING (order_ref, order_description, line_amount)
ANTI JOIN (FROM loaded JOIN migrate_payments USING (order_line_id))
    USING (order_ref, order_description, line_amount, invoice_reference)
WHERE invoice_reference IS NOT NULL
ORDER BY src_seq, order_line_id
