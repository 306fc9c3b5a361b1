WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS calendar_day
    FROM purchase_orders
), waits AS (
    SELECT o.order_ref, order_date, order_line_amount,
           coalesce((SELECT min(invoice_date) FROM invoice_payments p WHERE p.order_line_id = l.order_line_id),
                    'infinity'::DATE) AS invoiced_on
    FROM order_lines l JOIN purchase_orders o ON o.order_ref = l.order_parent_ref
    WHERE l.order_status <> 'Cancelled'
)
SELECT calendar_day, count(order_ref) AS waiting_lines, count(DISTINCT order_ref) AS waiting_orders,
       coalesce(sum(order_line_amount), 0) AS waiting_amount
FROM calendar LEFT JOIN waits ON order_date <= calendar_day AND calendar_day < invoiced_on
GROUP BY calendar_day
