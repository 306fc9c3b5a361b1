-- uses: distinct_details
SELECT supplier_name, count(DISTINCT order_reference) AS total_orders
FROM distinct_details WHERE order_period BETWEEN '2022-01-01' AND '2022-08-31'
GROUP BY ALL
