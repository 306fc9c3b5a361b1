WITH records AS (
    SELECT DISTINCT file_name, line_no,
           list_transform(
               regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1),
               lambda field: nullif(CASE WHEN starts_with(field, '"')
                                         THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                                         ELSE field END, '')) AS fields
    FROM order_file_lines
    WHERE line_text <> ''
)
SELECT file_name, line_no, f IS NOT NULL AS well_formed,
       f[1] AS order_ref, f[2] AS order_date, f[3] AS supplier_name, f[4] AS supp_contact_name,
       f[5] AS supp_address, f[6] AS supp_contact_number, f[7] AS supp_email, f[8] AS order_total_amount,
       f[9] AS order_description, f[10] AS order_status, f[11] AS order_line_amount,
       f[12] AS invoice_reference, f[13] AS invoice_date, f[14] AS invoice_status,
       f[15] AS invoice_hold_reason, f[16] AS invoice_amount, f[17] AS invoice_description
FROM (SELECT *, CASE WHEN len(fields) = 17 THEN fields END AS f FROM records)
WHERE fields[1] IS DISTINCT FROM 'ORDER_REF'
