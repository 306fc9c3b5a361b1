WITH small AS (
    SELECT *, split_part(order_description, ',', 1) AS category
    FROM purchase_orders WHERE order_total_amount BETWEEN 1 AND 49999
)
SELECT supplier_id, category, min(order_date) AS first_date, last_date, count(*) AS order_count,
       sum(order_total_amount) AS combined_amount
FROM small JOIN (SELECT DISTINCT supplier_id, category, order_date AS last_date FROM small)
    USING (supplier_id, category)
WHERE order_date BETWEEN last_date - 6 AND last_date
GROUP BY supplier_id, category, last_date
HAVING combined_amount >= 50000
