SELECT * FROM (
    SELECT 'order_staging' AS table_name, src_seq::TEXT AS row_key, supp_email AS value FROM order_staging
    UNION ALL
    SELECT 'suppliers', supplier_id::TEXT, supp_email FROM suppliers
)
WHERE value <> '' AND NOT regexp_matches(value, '(?s)@.*\.')
