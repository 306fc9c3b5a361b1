SELECT src_seq, days[1] AS order_date, days[2] AS invoice_date
FROM (
    SELECT src_seq, [
        CASE WHEN regexp_full_match(text, '[0-9]{1,2}/([0-9]{1,2}|[A-Za-z]+)/[0-9]{4}') AND NOT ends_with(text, '0000')
             THEN try_strptime(text, ['%d/%m/%Y', '%d/%b/%Y', '%d/%B/%Y'])::DATE END
        FOR text IN [translate(trim(sent, ' '), '-. ', '///') FOR sent IN [order_date, invoice_date]]] AS days
    FROM order_staging
)
