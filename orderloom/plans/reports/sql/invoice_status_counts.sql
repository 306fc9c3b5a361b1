-- uses: distinct_details
SELECT order_reference, invoice_reference, count(*) AS row_count,
       count(*) FILTER (invoice_status = 'Paid') AS paid_count,
       count(*) FILTER (invoice_status = 'Pending') AS pending_count
FROM distinct_details WHERE invoice_reference IS NOT NULL
GROUP BY ALL
