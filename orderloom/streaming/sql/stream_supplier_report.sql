-- uses: payment_facts
SELECT supplier_id, count(*) AS total_orders, sum(order_total_amount) AS total_value,
       list(order_total_amount ORDER BY order_total_amount DESC)[2] AS second_highest_total
FROM purchase_orders SEMI JOIN payment_facts USING (order_ref)
WHERE order_date BETWEEN '2022-01-01' AND '2022-08-31'
GROUP BY supplier_id
