-- uses: added_payments
SELECT src_seq, order_line_id, payment_id FROM added_lines LEFT JOIN added_payments USING (src_seq, order_line_id)
