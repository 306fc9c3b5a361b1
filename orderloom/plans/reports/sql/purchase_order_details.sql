-- uses: detail_rows
SELECT order_reference, order_date AS order_period, title AS supplier_name, total_text AS order_total_amount,
       order_status, invoice_reference, invoice_amount, invoice_status
FROM detail_rows
