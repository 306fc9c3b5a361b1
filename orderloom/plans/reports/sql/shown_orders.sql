SELECT *, CASE WHEN regexp_full_match(order_ref, 'PO[0-9]{10}') THEN order_ref[3:]::BIGINT END AS order_reference,
       CASE WHEN abs(order_total_amount) >= 10000000 THEN repeat('#', 13)
            ELSE lpad(concat(format('{:,}', nullif(order_total_amount, 0)::BIGINT), '.00'), 13, ' ') END AS total_text
FROM purchase_orders
