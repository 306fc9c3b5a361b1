SELECT table_name, fields[1] AS row_key, array_to_string([coalesce(field, '') FOR field IN fields], '|') AS field_values
FROM (
    SELECT 'suppliers' AS table_name, [UNPACK(COLUMNS(*)::TEXT)] AS fields FROM suppliers
    UNION ALL SELECT 'purchase_orders', [UNPACK(COLUMNS(*)::TEXT)] FROM purchase_orders
    UNION ALL SELECT 'order_lines', [UNPACK(COLUMNS(*)::TEXT)] FROM order_lines
    UNION ALL SELECT 'invoice_payments', [UNPACK(COLUMNS(*)::TEXT)] FROM invoice_payments
)
