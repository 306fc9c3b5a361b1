SELECT * FROM purchase_orders WHERE order_date BETWEEN '2022-01-01' AND '2022-08-31'
