-- uses: header_rows
SELECT DISTINCT ON (order_ref) * FROM header_rows ORDER BY src_seq
