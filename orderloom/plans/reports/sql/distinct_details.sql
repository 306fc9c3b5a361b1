-- uses: join_order_details
SELECT DISTINCT * FROM join_order_details
