-- uses: feed
SELECT table_name, rule, min(id) AS first_id, max(id) AS last_id, count(*) AS row_count
FROM (
    SELECT 'suppliers' AS table_name, 'supplier_key' AS rule, supplier_id AS id,
           [supplier_name, supp_contact_name] AS parts
    FROM suppliers
    UNION ALL
    SELECT 'order_lines', 'line_key', order_line_id, [order_ref, order_description, order_line_amount::TEXT]
    FROM order_lines
    UNION ALL
    SELECT 'order_staging', 'order_key', src_seq, [order_ref] FROM feed WHERE row_kind = 'header'
    UNION ALL
    SELECT 'order_staging', 'line_key', src_seq, [order_ref, order_description, line_amount::TEXT]
    FROM feed WHERE row_kind = 'line'
)
WHERE list_count(parts) = len(parts)
GROUP BY table_name, rule, parts
HAVING count(*) > 1
