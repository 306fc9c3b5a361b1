-- uses: second_highest_order
SELECT unnest([1, 2, 3, 4, 5, 6, 7]) AS line_no,
       unnest(['The Second Highest Order Detail is displayed below: ',
               concat('Order_Reference: ', order_reference),
               concat('ORDER_PERIOD: ', order_period),
               concat('SUPPLIER_NAME: ', supplier_name),
               concat('ORDER_TOTAL_AMOUNT: ', order_total_amount),
               concat('Order_Status: ', order_status),
               concat('INVOICE_REFERENCES: ', invoice_references)]) AS line_text
FROM second_highest_order
