-- uses: titled_suppliers
SELECT supplier_id, title AS title_name, upper(title) AS upper_name FROM titled_suppliers
