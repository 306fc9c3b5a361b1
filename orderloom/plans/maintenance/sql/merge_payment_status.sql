-- uses: feed
SELECT payment_id, p.invoice_status AS old_status, u.invoice_status, u.invoice_hold_reason
FROM invoice_payments p
JOIN (SELECT *, order_line_amount AS line_amount FROM order_lines) USING (order_line_id)
JOIN (
    SELECT DISTINCT ON (order_ref, order_description, line_amount, invoice_reference) *
    FROM feed WHERE row_kind = 'line' AND invoice_status IN ('Paid', 'Pending') ORDER BY src_seq DESC
) u USING (order_ref, order_description, line_amount, invoice_reference)
WHERE u.invoice_status <> p.invoice_status OR u.invoice_hold_reason IS DISTINCT FROM p.invoice_hold_reason
