-- uses: rank_orders
SELECT order_reference, invoice_references FROM rank_orders
