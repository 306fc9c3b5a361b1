-- uses: migrate_suppliers
SELECT src_seq, order_ref, min(supplier_id) AS supplier_id, nullif(count(supplier_id), 0) AS supplier_matches
FROM feed LEFT JOIN migrate_suppliers USING (supplier_name, supp_contact_name)
WHERE row_kind = 'header'
GROUP BY src_seq, order_ref
