-- uses: distinct_details
SELECT order_reference, invoice_reference, sum(invoice_amount) AS invoice_total
FROM distinct_details WHERE invoice_reference IS NOT NULL
GROUP BY ALL
