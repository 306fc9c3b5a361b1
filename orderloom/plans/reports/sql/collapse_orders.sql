-- uses: distinct_details
SELECT DISTINCT order_reference, order_period, upper(supplier_name) AS supplier_name, order_total_amount, order_status
FROM distinct_details
