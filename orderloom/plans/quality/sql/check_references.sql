-- uses: feed
SELECT 'order_staging' AS table_name, src_seq::TEXT AS row_key, order_parent_ref AS missing_key
FROM feed
WHERE row_kind = 'line'
  AND order_parent_ref NOT IN (SELECT order_ref FROM purchase_orders UNION SELECT order_ref
      FROM feed WHERE row_kind = 'header')
UNION ALL
SELECT 'purchase_orders', order_ref, supplier_id::TEXT FROM purchase_orders ANTI JOIN suppliers USING (supplier_id)
UNION ALL
SELECT 'order_lines', order_line_id::TEXT, order_parent_ref FROM order_lines
WHERE order_parent_ref NOT IN (SELECT order_ref FROM purchase_orders)
UNION ALL
SELECT 'invoice_payments', payment_id::TEXT, order_line_id::TEXT FROM invoice_payments
ANTI JOIN order_lines USING (order_line_id)
