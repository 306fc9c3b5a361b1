-- uses: feed
SELECT * FROM feed
WHERE length(supplier_name) <= 100 AND length(supp_contact_name) <= 100 AND length(supp_address) <= 200
  AND length(supp_email) <= 50 AND supp_email LIKE '%@%.%'
  AND coalesce(length(supp_mobile_number), 0) <= 15 AND coalesce(length(supp_phone_number), 0) <= 15
