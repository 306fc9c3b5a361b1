-- uses: shown_orders
SELECT order_ref, order_reference FROM shown_orders
