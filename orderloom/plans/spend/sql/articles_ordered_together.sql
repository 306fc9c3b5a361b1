WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY article) AS orders
    FROM (SELECT DISTINCT order_parent_ref, lower(trim(order_description, ' ')) AS article
          FROM order_lines WHERE order_status <> 'Cancelled')
)
SELECT a.article AS article_a, b.article AS article_b, count(*) AS pair_orders, a.orders AS orders_a,
       b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT order_parent_ref) FROM held) / (a.orders * b.orders) AS lift
FROM held a JOIN held b ON a.order_parent_ref = b.order_parent_ref AND a.article < b.article
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 5
