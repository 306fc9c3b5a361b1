-- uses: added_lines
SELECT src_seq, row_kind,
       CASE WHEN src_seq NOT IN (SELECT src_seq FROM fit_suppliers) THEN 'rejected'
            WHEN EXISTS (FROM suppliers s WHERE s.supplier_name = f.supplier_name
                                            AND s.supp_contact_name = f.supp_contact_name) THEN 'stored'
            WHEN src_seq IN (SELECT src_seq FROM added_suppliers) THEN 'added'
            ELSE 'repeat' END AS supplier_outcome,
       CASE WHEN row_kind = 'other' THEN 'ignored'
            WHEN src_seq NOT IN (SELECT src_seq FROM fit_headers UNION ALL SELECT src_seq FROM fit_lines)
                THEN 'rejected'
            WHEN row_kind = 'header' AND order_ref IN (SELECT order_ref FROM purchase_orders) THEN 'stored'
            WHEN row_kind = 'line' AND EXISTS (FROM order_lines l WHERE l.order_ref = f.order_ref
                AND l.order_description = f.order_description AND l.order_line_amount = f.line_amount) THEN 'stored'
            WHEN src_seq IN (SELECT src_seq FROM added_orders UNION ALL SELECT src_seq FROM added_lines) THEN 'added'
            ELSE 'repeat' END AS row_outcome
FROM feed f
