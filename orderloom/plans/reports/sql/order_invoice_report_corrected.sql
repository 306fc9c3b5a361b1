-- uses: payment_facts
SELECT order_ref, invoice_reference, count(*) AS payment_count,
       count(*) FILTER (invoice_status = 'Paid') AS paid_count,
       count(*) FILTER (invoice_status = 'Pending') AS pending_count,
       sum(invoice_amount) AS invoice_total, sum(if(copy_no > 1, invoice_amount, 0)) AS understated_by,
       CASE WHEN paid_count = payment_count THEN 'OK' WHEN pending_count > 0 THEN 'To follow up'
            ELSE 'To verify' END AS action
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_ref, invoice_reference, invoice_amount, invoice_status) AS copy_no
    FROM payment_facts WHERE invoice_reference IS NOT NULL
)
GROUP BY order_ref, invoice_reference
