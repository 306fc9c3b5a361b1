-- uses: fit_suppliers
SELECT (SELECT coalesce(max(supplier_id), 0) FROM suppliers) + row_number() OVER (ORDER BY src_seq) AS supplier_id, *
FROM (
    SELECT DISTINCT ON (supplier_name, supp_contact_name) *
    FROM fit_suppliers ANTI JOIN suppliers USING (supplier_name, supp_contact_name)
    ORDER BY src_seq
)
