-- uses: added_lines
SELECT l.order_ref, l.order_description, l.line_amount AS order_line_amount, l.order_status, o.order_date,
       s.supplier_name,
       l.invoice_reference, if(l.invoice_reference IS NULL, NULL, l.booked_amount) AS invoice_amount
FROM added_lines l JOIN migrate_orders o ON o.order_ref = l.order_parent_ref
JOIN migrate_suppliers s USING (supplier_id)
