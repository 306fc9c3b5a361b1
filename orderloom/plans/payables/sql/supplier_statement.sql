-- uses: payment_facts
SELECT payment_id, supplier_id, row_number() OVER entries AS entry_no, order_ref, invoice_date, invoice_amount,
       sum(invoice_amount) OVER entries AS invoiced_to_date,
       sum(if(invoice_status = 'Pending', invoice_amount, 0)) OVER entries AS pending_to_date,
       sum(invoice_amount) OVER (PARTITION BY supplier_id ORDER BY invoice_date RANGE INTERVAL 29 DAYS PRECEDING)
           AS invoiced_last_30_days
FROM payment_facts
WINDOW entries AS (PARTITION BY supplier_id ORDER BY invoice_date, payment_id)
