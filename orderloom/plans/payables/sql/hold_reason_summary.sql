SELECT *, payment_count / sum(payment_count) OVER (PARTITION BY invoice_month) AS payment_share
FROM (
    SELECT date_trunc('month', invoice_date)::DATE AS invoice_month,
           coalesce(nullif(lower(trim(invoice_hold_reason, ' ')), ''), '(none)') AS hold_reason,
           count(*) AS payment_count, count(DISTINCT invoice_reference) AS invoice_count,
           sum(invoice_amount) AS pending_amount
    FROM invoice_payments WHERE invoice_status = 'Pending' GROUP BY ALL
)
