WITH priced AS (
    SELECT order_line_id, lower(trim(order_description, ' ')) AS article, order_line_amount
    FROM order_lines WHERE order_line_amount > 0
)
SELECT * FROM priced JOIN (
    SELECT article, list_sort(list(order_line_amount))[(count(*) + 1) // 2] AS median_amount, count(*) AS article_lines
    FROM priced GROUP BY article HAVING count(*) >= 10
) USING (article)
WHERE order_line_amount >= 20 * median_amount OR 20 * order_line_amount <= median_amount
