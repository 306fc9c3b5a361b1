-- uses: detail_rows
SELECT order_reference, row_number() OVER (ORDER BY order_total_amount DESC, order_reference) AS row_num,
       order_total_amount AS order_total, upper(title) AS supplier_name,
       count(DISTINCT invoice_reference) AS invoice_count,
       string_agg(DISTINCT invoice_reference, '|' ORDER BY invoice_reference) AS invoice_references
FROM detail_rows
GROUP BY order_reference, order_total_amount, title
