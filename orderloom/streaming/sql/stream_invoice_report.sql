-- uses: order_invoice_report
SELECT * FROM order_invoice_report
