-- uses: feed
SELECT src_seq, column_name, target_table
FROM feed, LATERAL (VALUES
    ('suppliers', 'supplier_name', supplier_name),
    ('suppliers', 'supp_contact_name', supp_contact_name),
    ('suppliers', 'supp_address', supp_address),
    ('suppliers', 'supp_email', supp_email),
    ('purchase_orders', 'order_date', order_date),
    ('purchase_orders', 'order_description', order_description),
    ('purchase_orders', 'order_status', order_status),
    ('order_lines', 'order_description', order_description),
    ('order_lines', 'order_status', order_status),
    ('order_lines', 'order_line_amount', order_line_amount),
    ('invoice_payments', 'invoice_date', invoice_date),
    ('invoice_payments', 'invoice_status', invoice_status),
    ('invoice_payments', 'invoice_amount', invoice_amount)
) required(target_table, column_name, value)
WHERE value IS NULL
  AND CASE target_table WHEN 'suppliers' THEN true
                        WHEN 'purchase_orders' THEN row_kind = 'header'
                        WHEN 'order_lines' THEN row_kind = 'line'
                        ELSE row_kind = 'line' AND invoice_reference IS NOT NULL END
