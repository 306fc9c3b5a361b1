-- uses: payment_facts
SELECT o.order_ref, supplier_id, order_date, order_total_amount, o.order_status, count(order_line_id) AS line_count,
       CASE WHEN line_count = 0 THEN 'no lines'
            WHEN bool_and(l.order_status = 'Cancelled') THEN 'all cancelled' ELSE 'awaiting invoice' END AS reason
FROM purchase_orders o LEFT JOIN order_lines l ON l.order_parent_ref = o.order_ref
WHERE o.order_ref NOT IN (SELECT order_ref FROM payment_facts)
GROUP BY 1, 2, 3, 4, 5
