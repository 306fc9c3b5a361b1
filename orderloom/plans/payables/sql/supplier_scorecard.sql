-- uses: payment_facts
SELECT supplier_id, coalesce(orders, 0) AS order_count, coalesce(lines, 0) AS line_count,
       coalesce(n, 0) AS payment_count,
       cancelled_share, pending_share, lags[(n + 1) // 2]::INT AS median_lag_days,
       lags[(9 * n + 9) // 10]::INT AS p90_lag_days
FROM suppliers
LEFT JOIN (
    SELECT supplier_id, count(DISTINCT o.order_ref) AS orders, count(order_line_id) AS lines,
           avg((l.order_status = 'Cancelled')::INT) AS cancelled_share
    FROM purchase_orders o LEFT JOIN order_lines l ON l.order_parent_ref = o.order_ref GROUP BY supplier_id
) USING (supplier_id)
LEFT JOIN (
    SELECT supplier_id, count(*) AS n, avg((invoice_status = 'Pending')::INT) AS pending_share,
           list_sort(list(invoice_date - order_date)) AS lags
    FROM payment_facts GROUP BY supplier_id
) USING (supplier_id)
