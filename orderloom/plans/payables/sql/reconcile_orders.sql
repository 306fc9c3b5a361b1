-- uses: payment_facts
SELECT order_ref, order_total_amount, coalesce(lines, 0) AS line_count, coalesce(received, 0) AS received_amount,
       coalesce(cancelled, 0) AS cancelled_amount, coalesce(invoiced, 0) AS invoiced_amount,
       coalesce(paid, 0) AS paid_amount,
       order_total_amount - received_amount - cancelled_amount AS total_gap,
       received_amount - invoiced_amount AS invoice_gap
FROM purchase_orders
LEFT JOIN (
    SELECT order_parent_ref AS order_ref, count(*) AS lines,
           sum(order_line_amount) FILTER (order_status = 'Received') AS received,
           sum(order_line_amount) FILTER (order_status = 'Cancelled') AS cancelled
    FROM order_lines GROUP BY order_parent_ref
) USING (order_ref)
LEFT JOIN (
    SELECT order_ref, sum(invoice_amount) AS invoiced, sum(invoice_amount) FILTER (invoice_status = 'Paid') AS paid
    FROM payment_facts GROUP BY order_ref
) USING (order_ref)
