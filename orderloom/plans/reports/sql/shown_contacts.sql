-- uses: titled_suppliers
SELECT *, regexp_replace(supp_mobile_number, '(?s)^(.{4})(.{4})$', '\1-\2') AS supplier_contact1,
       regexp_replace(supp_phone_number, '(?s)^(.{3})(.{4})$', '\1-\2') AS supplier_contact2
FROM titled_suppliers
