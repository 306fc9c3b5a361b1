-- uses: fit_lines
SELECT src_seq, 'suppliers' AS target_table FROM feed WHERE supplier_name IS NULL OR supp_contact_name IS NULL
UNION
SELECT min(src_seq), 'suppliers' FROM feed ANTI JOIN suppliers USING (supplier_name, supp_contact_name)
GROUP BY supplier_name, supp_contact_name HAVING min(src_seq) NOT IN (SELECT src_seq FROM fit_suppliers)
UNION
SELECT src_seq, 'purchase_orders' FROM feed JOIN suppliers USING (supplier_name, supp_contact_name)
WHERE row_kind = 'header' GROUP BY src_seq HAVING count(*) > 1
UNION
SELECT min(src_seq), 'purchase_orders' FROM feed ANTI JOIN purchase_orders USING (order_ref)
WHERE row_kind = 'header' GROUP BY order_ref HAVING min(src_seq) NOT IN (SELECT src_seq FROM fit_headers)
UNION
SELECT src_seq, 'order_lines' FROM feed WHERE row_kind = 'line' AND (order_description IS NULL OR line_amount IS NULL)
UNION
SELECT min(src_seq), 'order_lines'
FROM feed ANTI JOIN (SELECT *, order_line_amount AS line_amount FROM order_lines)
    USING (order_ref, order_description, line_amount)
WHERE row_kind = 'line'
GROUP BY order_ref, order_description, line_amount HAVING min(src_seq) NOT IN (SELECT src_seq FROM fit_lines)
