SELECT order_ref, upper(strftime(order_date, '%b-%Y')) AS order_period FROM purchase_orders
