-- uses: feed
SELECT DISTINCT ON (supplier_name, supp_contact_name)
       src_seq, supplier_name, supp_contact_name, supp_address, supp_mobile_number, supp_phone_number, supp_email
FROM feed WHERE supplier_name IS NOT NULL AND supp_contact_name IS NOT NULL
ORDER BY src_seq
