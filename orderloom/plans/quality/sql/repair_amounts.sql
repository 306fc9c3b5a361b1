WITH slips AS (
    SELECT src_seq, order_total_amount AS header, order_line_amount AS line, invoice_amount AS invoice,
           [slip FOR slip IN ['S5', 'o0', 'I1'] IF contains(order_line_amount, slip[1])][1] AS line_slip,
           [slip FOR slip IN ['S5', 'o0', 'I1'] IF contains(invoice_amount, slip[1])][1] AS invoice_slip
    FROM order_staging
), texts AS (
    SELECT src_seq, [trim(replace(text, ',', ''), ' ') FOR text IN [
               header,
               if(line_slip IS NULL, line, replace(line, line_slip[1], line_slip[2])),
               if(invoice_slip IS NULL, invoice, replace(line, invoice_slip[1], invoice_slip[2])),
               if(invoice_slip IS NULL, invoice, replace(invoice, invoice_slip[1], invoice_slip[2]))]] AS texts
    FROM slips
), numbers AS (
    -- The first decimal alone decides which way a number is rounded.
    SELECT src_seq,
           [try_cast(round(try_cast(regexp_extract(text, '^([+-]?[0-9]+(\.[0-9])?)[0-9]*$', 1) AS DECIMAL(38, 1)))
                              AS DECIMAL(20, 0)) FOR text IN texts] AS n
    FROM texts
)
SELECT src_seq, n[1] AS order_total, n[2] AS line_amount, n[3] AS invoice_amount, n[4] AS invoice_amount_corrected
FROM numbers
