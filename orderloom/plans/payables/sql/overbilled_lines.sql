SELECT *, invoiced_amount - allowed_amount AS excess_amount
FROM (
    SELECT order_line_id, order_parent_ref, count(*) AS payment_count,
           if(order_status = 'Cancelled', 0, order_line_amount) AS allowed_amount,
           sum(invoice_amount) AS invoiced_amount
    FROM order_lines JOIN invoice_payments USING (order_line_id) GROUP BY ALL
)
WHERE invoiced_amount > allowed_amount
