SELECT supplier_id, spend, spend_rank, so_far::DOUBLE / all_spend::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - spend) * 100 < all_spend * 80 THEN 'A'
            WHEN (so_far - spend) * 100 < all_spend * 95 THEN 'B' ELSE 'C' END AS spend_class
FROM (
    SELECT *, row_number() OVER ranking AS spend_rank, sum(spend) OVER ranking AS so_far,
           sum(spend) OVER () AS all_spend
    FROM (
        SELECT supplier_id, sum(order_total_amount) AS spend FROM purchase_orders
        WHERE order_date BETWEEN '2022-01-01' AND '2022-08-31' GROUP BY supplier_id HAVING spend > 0
    )
    WINDOW ranking AS (ORDER BY spend DESC, supplier_id)
)
