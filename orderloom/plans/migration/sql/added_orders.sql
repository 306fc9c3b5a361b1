-- uses: fit_headers
SELECT DISTINCT ON (order_ref) * FROM fit_headers ANTI JOIN purchase_orders USING (order_ref) ORDER BY src_seq
