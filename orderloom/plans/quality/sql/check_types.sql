-- uses: feed
SELECT src_seq, column_name, rule, value
FROM (SELECT *, row_kind = 'line' AND invoice_reference IS NOT NULL AS invoiced FROM feed), LATERAL (VALUES
    ('supplier_name', 'too_wide', supplier_name, length(supplier_name) > 100),
    ('supp_contact_name', 'too_wide', supp_contact_name, length(supp_contact_name) > 100),
    ('supp_address', 'too_wide', supp_address, length(supp_address) > 200),
    ('supp_email', 'too_wide', supp_email, length(supp_email) > 50),
    ('supp_contact_number', 'too_wide', supp_contact_number,
        length(supp_mobile_number) > 15 OR length(supp_phone_number) > 15),
    ('order_description', 'too_wide', order_description, row_kind <> 'other' AND length(order_description) > 100),
    ('order_ref', 'too_wide', order_ref, length(order_ref) > 14),
    ('invoice_reference', 'too_wide', invoice_reference, invoiced AND length(invoice_reference) > 22),
    ('invoice_hold_reason', 'too_wide', invoice_hold_reason, invoiced AND length(invoice_hold_reason) > 100),
    ('invoice_description', 'too_wide', invoice_description, invoiced AND length(invoice_description) > 50),
    ('order_date', 'bad_date', order_date, row_kind = 'header' AND order_day IS NULL),
    ('invoice_date', 'bad_date', invoice_date, invoiced AND invoice_day IS NULL),
    ('order_total_amount', 'bad_amount', order_total_amount, row_kind = 'header' AND order_total IS NULL),
    ('order_line_amount', 'bad_amount', order_line_amount, row_kind = 'line' AND line_amount IS NULL),
    ('invoice_amount', 'bad_amount', invoice_amount, invoiced AND booked_amount IS NULL)
) checked(column_name, rule, value, broken)
WHERE broken AND value IS NOT NULL
