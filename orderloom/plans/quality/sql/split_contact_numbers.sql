WITH cleaning AS (
    SELECT src_seq, nullif(CASE WHEN contains(t, '.') THEN replace(t, '.', '')
                                WHEN contains(t, 'o') THEN replace(t, 'o', '0')
                                WHEN contains(t, 'S') THEN replace(t, 'S', '5')
                                ELSE replace(t, ' ', '') END, '') AS cleaned
    FROM (SELECT src_seq, supp_contact_number AS t FROM order_staging)
), listed AS (
    SELECT *, CASE WHEN contains(cleaned, ',')
                   THEN [nullif(trim(piece, ' '), '') FOR piece IN string_split(cleaned, ',') IF piece <> '']
                   ELSE [cleaned] END AS numbers
    FROM cleaning
)
SELECT src_seq, cleaned,
       CASE WHEN numbers[1] LIKE '5%' THEN numbers[1] ELSE numbers[2] END AS supp_mobile_number,
       CASE WHEN numbers[1] LIKE '5%' THEN numbers[2] ELSE numbers[1] END AS supp_phone_number
FROM listed
