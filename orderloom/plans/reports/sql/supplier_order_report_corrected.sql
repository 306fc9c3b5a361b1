-- uses: payment_facts
SELECT supplier_id, supplier_name, supp_contact_name, count(order_ref) AS total_orders,
       coalesce(sum(order_total_amount), 0) AS total_value, count(*) FILTER (invoiced) AS invoiced_orders,
       coalesce(sum(order_total_amount) FILTER (invoiced), 0) AS invoiced_value
FROM suppliers LEFT JOIN (
    SELECT *, order_ref IN (SELECT order_ref FROM payment_facts) AS invoiced
    FROM purchase_orders WHERE order_date BETWEEN '2022-01-01' AND '2022-08-31'
) USING (supplier_id)
GROUP BY ALL
