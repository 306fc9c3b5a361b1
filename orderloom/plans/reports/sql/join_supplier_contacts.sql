-- uses: distinct_details, titled_suppliers
SELECT DISTINCT supp_contact_name, supp_mobile_number, supp_phone_number, d.supplier_name
FROM (SELECT DISTINCT supplier_name FROM distinct_details) d
JOIN titled_suppliers s ON upper(d.supplier_name) = upper(s.title)
