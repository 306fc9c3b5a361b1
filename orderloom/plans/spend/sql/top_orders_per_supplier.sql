-- uses: payment_facts
SELECT supplier_id,
       row_number() OVER (PARTITION BY supplier_id ORDER BY order_total_amount DESC, order_ref)::INT AS row_num,
       order_ref, order_date, order_total_amount, count(DISTINCT invoice_reference) AS invoice_count
FROM payment_facts
GROUP BY supplier_id, order_ref, order_date, order_total_amount
QUALIFY row_num <= 2
