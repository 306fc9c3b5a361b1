-- uses: staging_scan, split_contact_numbers, repair_amounts, parse_dates
SELECT s.*, c.supp_mobile_number, c.supp_phone_number, a.order_total, a.line_amount,
       a.invoice_amount AS booked_amount, a.invoice_amount_corrected,
       d.order_date AS order_day, d.invoice_date AS invoice_day, left(s.order_ref, 12) AS order_parent_ref,
       CASE WHEN length(s.order_ref) = 12 AND s.order_total_amount IS NOT NULL THEN 'header'
            WHEN length(s.order_ref) > 12 THEN 'line' ELSE 'other' END AS row_kind
FROM staging_scan s
JOIN split_contact_numbers c USING (src_seq)
JOIN repair_amounts a USING (src_seq)
JOIN parse_dates d USING (src_seq)
