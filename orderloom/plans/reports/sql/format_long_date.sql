SELECT order_ref, strftime(order_date, '%B %-d, %Y') AS order_period FROM purchase_orders
