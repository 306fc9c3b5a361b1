-- uses: invoice_status_counts
SELECT order_reference, invoice_reference,
       CASE WHEN paid_count = row_count THEN 'OK' WHEN pending_count > 0 THEN 'To follow up'
            ELSE 'To verify' END AS action
FROM invoice_status_counts
