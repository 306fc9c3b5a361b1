-- uses: added_payments
SELECT order_line_id, l.order_ref, l.line_amount AS order_line_amount, p.payment_id, p.invoice_reference,
       p.booked_amount AS invoice_amount
FROM added_lines l LEFT JOIN added_payments p USING (order_line_id)
