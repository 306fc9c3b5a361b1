SELECT order_year, category, order_status, count(*) AS order_count, count(DISTINCT supplier_id) AS supplier_count,
       sum(order_total_amount) AS spend, max(order_total_amount) AS largest_order
FROM (SELECT *, year(order_date)::TEXT AS order_year, split_part(order_description, ',', 1) AS category
    FROM purchase_orders)
GROUP BY CUBE (order_year, category, order_status)
HAVING count(*) > 0
