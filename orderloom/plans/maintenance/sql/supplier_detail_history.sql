-- uses: feed
WITH marked AS (
    SELECT *, [supp_address, supp_contact_number, supp_email]
               IS DISTINCT FROM lag([supp_address, supp_contact_number, supp_email])
              OVER (PARTITION BY supplier_name, supp_contact_name ORDER BY sent_at, src_seq) AS starts
    FROM feed WHERE supplier_name IS NOT NULL AND supp_contact_name IS NOT NULL AND sent_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY supplier_name, supp_contact_name ORDER BY sent_at, src_seq)
        AS version_no
    FROM marked
)
SELECT supplier_name, supp_contact_name, version_no, supp_address, supp_contact_number, supp_email,
       min(sent_at) AS valid_from,
       lead(min(sent_at)) OVER (PARTITION BY supplier_name, supp_contact_name ORDER BY version_no) AS valid_to,
       count(*) AS row_count
FROM numbered
GROUP BY 1, 2, 3, 4, 5, 6
