-- uses: payment_facts, titled_suppliers, shown_orders
SELECT DISTINCT order_reference, o.order_date, title, o.order_total_amount, total_text, o.order_status,
       invoice_reference, invoice_amount, invoice_status
FROM shown_orders o JOIN titled_suppliers USING (supplier_id) JOIN payment_facts USING (order_ref)
WHERE order_reference IS NOT NULL
