-- uses: purchase_order_details, order_invoice_report, supplier_order_report
SELECT report_name, array_to_string([coalesce(field, '') FOR field IN fields], '|') AS field_values
FROM (
    SELECT 'purchase_order_details' AS report_name, [UNPACK(COLUMNS(*)::TEXT)] AS fields FROM purchase_order_details
    UNION ALL SELECT 'order_invoice_report', [UNPACK(COLUMNS(*)::TEXT)] FROM order_invoice_report
    UNION ALL SELECT 'supplier_order_report', [UNPACK(COLUMNS(*)::TEXT)] FROM supplier_order_report
)
