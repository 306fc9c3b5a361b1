-- uses: rank_orders
SELECT order_reference, strftime(order_date, '%B %-d, %Y') AS order_period, supplier_name,
       total_text AS order_total_amount, order_status, invoice_references
FROM rank_orders JOIN shown_orders USING (order_reference)
WHERE row_num = 2
