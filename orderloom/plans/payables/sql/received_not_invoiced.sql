SELECT supplier_id, count(*) AS line_count, count(DISTINCT order_ref) AS order_count, sum(remainder) AS accrued_amount,
       min(order_date) AS oldest_order_date
FROM purchase_orders JOIN (
    SELECT order_parent_ref, order_line_amount - (
        SELECT coalesce(sum(invoice_amount), 0) FROM invoice_payments p
        WHERE p.order_line_id = l.order_line_id AND invoice_date <= '2022-08-31') AS remainder
    FROM order_lines l WHERE order_status = 'Received'
) ON order_parent_ref = order_ref
WHERE order_date <= '2022-08-31' AND remainder > 0
GROUP BY supplier_id
