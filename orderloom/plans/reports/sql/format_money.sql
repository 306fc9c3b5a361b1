-- uses: shown_orders
SELECT order_ref, total_text AS narrow_text,
       CASE WHEN abs(order_total_amount) >= 100000000 THEN repeat('#', 14)
            ELSE lpad(format('{:,}.00', order_total_amount::BIGINT), 14, ' ') END AS wide_text
FROM shown_orders
