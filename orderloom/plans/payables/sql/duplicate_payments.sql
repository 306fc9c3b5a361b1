-- uses: payment_facts
SELECT payment_id, lag(payment_id) OVER alike AS previous_payment_id, supplier_id, invoice_amount,
       (invoice_date - lag(invoice_date) OVER alike)::INT AS days_apart,
       order_line_id = lag(order_line_id) OVER alike AS same_line,
       coalesce(invoice_reference = lag(invoice_reference) OVER alike, false) AS same_invoice
FROM payment_facts
WHERE invoice_amount > 0
WINDOW alike AS (PARTITION BY supplier_id, invoice_amount, lower(trim(line_description, ' ')) ORDER BY invoice_date,
    payment_id)
QUALIFY days_apart <= 30
