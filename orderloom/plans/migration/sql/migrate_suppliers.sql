-- uses: added_suppliers
SELECT * FROM suppliers
UNION ALL
SELECT supplier_id, supplier_name, supp_contact_name, supp_address, supp_mobile_number, supp_phone_number, supp_email
FROM added_suppliers
