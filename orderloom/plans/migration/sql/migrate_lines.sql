-- uses: added_lines
SELECT * FROM order_lines
UNION ALL
SELECT order_line_id, order_ref, order_parent_ref, order_description, order_status, line_amount FROM added_lines
