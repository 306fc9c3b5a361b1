-- uses: payment_facts, titled_suppliers, shown_orders
SELECT order_reference, o.order_date AS order_period, title AS supplier_name, o.order_total_amount, o.order_status,
       invoice_reference, invoice_amount, invoice_status
FROM shown_orders o JOIN titled_suppliers USING (supplier_id) JOIN payment_facts USING (order_ref)
WHERE order_reference IS NOT NULL
