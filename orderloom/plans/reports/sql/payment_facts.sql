SELECT p.*, l.order_description AS line_description, o.*
FROM invoice_payments p JOIN order_lines l USING (order_line_id)
JOIN purchase_orders o ON o.order_ref = l.order_parent_ref
