-- uses: added_payments
SELECT * FROM invoice_payments
UNION ALL
SELECT payment_id, invoice_reference, order_line_id, invoice_day, invoice_status, invoice_hold_reason, booked_amount,
       invoice_description
FROM added_payments
