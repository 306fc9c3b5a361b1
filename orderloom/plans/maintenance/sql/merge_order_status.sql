SELECT order_ref, o.order_status AS old_status, coalesce(u.order_status, o.order_status) AS order_status,
       sent_at AS status_sent_at
FROM purchase_orders o LEFT JOIN (
    SELECT DISTINCT ON (order_ref) *
    FROM (SELECT *, 1 AS delivery FROM order_staging UNION ALL SELECT *, 2 FROM order_staging_next)
    WHERE length(order_ref) = 12 AND order_total_amount <> '' AND order_status IN ('Open', 'Closed')
    ORDER BY sent_at DESC NULLS LAST, delivery DESC, src_seq DESC
) u USING (order_ref)
