-- uses: added_lines
SELECT (SELECT coalesce(max(payment_id), 0) FROM invoice_payments)
           + row_number() OVER (ORDER BY src_seq) AS payment_id, *
FROM added_lines WHERE invoice_reference IS NOT NULL
