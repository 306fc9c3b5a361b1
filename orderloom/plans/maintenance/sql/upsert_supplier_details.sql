-- uses: migrate_suppliers
SELECT m.supplier_id, f.supplier_name, f.supp_contact_name, f.supp_address, f.supp_mobile_number, f.supp_phone_number,
       f.supp_email,
       CASE WHEN m.supplier_id NOT IN (SELECT supplier_id FROM suppliers) THEN 'inserted'
            WHEN [m.supp_address, m.supp_mobile_number, m.supp_phone_number, m.supp_email]
                IS DISTINCT FROM [f.supp_address, f.supp_mobile_number, f.supp_phone_number, f.supp_email]
                    THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM migrate_suppliers m
JOIN (SELECT DISTINCT ON (supplier_name, supp_contact_name) * FROM fit_suppliers ORDER BY src_seq DESC) f
    USING (supplier_name, supp_contact_name)
UNION ALL
SELECT *, 'unchanged' FROM suppliers ANTI JOIN fit_suppliers USING (supplier_name, supp_contact_name)
