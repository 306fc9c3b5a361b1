-- uses: feed
SELECT src_seq, invoice_reference, invoice_day AS invoice_date, invoice_status, invoice_hold_reason,
       booked_amount AS invoice_amount, invoice_description
FROM feed WHERE row_kind = 'line' AND invoice_reference IS NOT NULL
