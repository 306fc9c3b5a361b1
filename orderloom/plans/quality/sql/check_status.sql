-- uses: feed
SELECT 'order_staging' AS table_name, src_seq::TEXT AS row_key, 'order_status' AS column_name, order_status AS value
FROM feed
WHERE row_kind = 'header' AND order_status NOT IN ('Open', 'Closed')
   OR row_kind = 'line' AND order_status NOT IN ('Received', 'Cancelled')
UNION ALL
SELECT 'order_staging', src_seq::TEXT, 'invoice_status', invoice_status FROM feed
WHERE row_kind = 'line' AND invoice_reference IS NOT NULL AND invoice_status NOT IN ('Paid', 'Pending')
UNION ALL
SELECT 'purchase_orders', order_ref, 'order_status', order_status FROM purchase_orders
WHERE order_status NOT IN ('Open', 'Closed')
UNION ALL
SELECT 'order_lines', order_line_id::TEXT, 'order_status', order_status FROM order_lines
WHERE order_status NOT IN ('Received', 'Cancelled')
UNION ALL
SELECT 'invoice_payments', payment_id::TEXT, 'invoice_status', invoice_status FROM invoice_payments
WHERE invoice_status NOT IN ('Paid', 'Pending')
