WITH dated AS (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM purchase_orders),
months AS (
    SELECT supplier_id,
           unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE AS order_month
    FROM dated GROUP BY supplier_id
)
SELECT *, spend - lag(spend) OVER (PARTITION BY supplier_id ORDER BY order_month) AS spend_change,
       sum(spend) OVER (PARTITION BY supplier_id, year(order_month) ORDER BY order_month) AS year_to_date
FROM (
    SELECT supplier_id, order_month, count(order_ref) AS order_count, coalesce(sum(order_total_amount), 0) AS spend
    FROM months LEFT JOIN dated USING (supplier_id, order_month) GROUP BY ALL
)
