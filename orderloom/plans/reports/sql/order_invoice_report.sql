-- uses: detail_rows
SELECT order_reference, upper(strftime(order_date, '%b-%Y')) AS order_period, title AS supplier_name,
       total_text AS order_total_amount, order_status, invoice_reference,
       CASE WHEN abs(amount) >= 10000000 THEN repeat('#', 13)
            ELSE lpad(concat(format('{:,}', nullif(amount, 0)::BIGINT), '.00'), 13, ' ') END AS invoice_total_amount,
       action
FROM (
    SELECT order_reference, order_date, title, total_text, order_status, invoice_reference,
           sum(invoice_amount) AS amount,
           CASE WHEN bool_and(invoice_status = 'Paid') THEN 'OK'
                WHEN bool_or(invoice_status = 'Pending') THEN 'To follow up' ELSE 'To verify' END AS action
    FROM detail_rows WHERE invoice_reference IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT order_reference, order_date, title, total_text, order_status, NULL, invoice_amount, 'OK'
    FROM detail_rows WHERE invoice_reference IS NULL
)
