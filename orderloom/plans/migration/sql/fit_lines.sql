-- uses: valid_lines, migrate_orders
SELECT * FROM valid_lines WHERE order_parent_ref IN (SELECT order_ref FROM migrate_orders)
