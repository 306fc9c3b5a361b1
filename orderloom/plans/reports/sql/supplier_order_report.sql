-- uses: detail_rows, shown_contacts
SELECT title AS supplier_name, supp_contact_name AS supplier_contact_name, supplier_contact1, supplier_contact2,
       total_orders,
       CASE WHEN abs(total_value) >= 100000000 THEN repeat('#', 14)
            ELSE lpad(format('{:,}.00', total_value::BIGINT), 14, ' ') END AS order_total_amount,
       total_value
FROM (
    SELECT title, count(DISTINCT order_reference) AS total_orders, sum(DISTINCT order_total_amount) AS total_value
    FROM detail_rows WHERE order_date BETWEEN '2022-01-01' AND '2022-08-31' GROUP BY title
)
JOIN (SELECT DISTINCT upper(title) AS name_key, COLUMNS('contact|number') FROM shown_contacts)
    ON upper(title) = name_key
