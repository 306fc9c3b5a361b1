-- uses: added_orders
SELECT * FROM purchase_orders
UNION ALL
SELECT order_ref, order_day, supplier_id, order_total, order_description, order_status FROM added_orders
