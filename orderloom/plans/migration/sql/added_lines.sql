-- uses: fit_lines
SELECT (SELECT coalesce(max(order_line_id), 0) FROM order_lines)
           + row_number() OVER (ORDER BY src_seq) AS order_line_id, *
FROM (
    SELECT DISTINCT ON (order_ref, order_description, line_amount) *
    FROM fit_lines ANTI JOIN (SELECT *, order_line_amount AS line_amount FROM order_lines)
        USING (order_ref, order_description, line_amount)
    ORDER BY src_seq
)
