WITH folded AS (
    SELECT *, [upper(regexp_replace(part, '[^\p{L}\p{N}]', '', 'g')) FOR part IN [supplier_name, supp_contact_name]]
        AS parts,
           (SELECT count(*) FROM purchase_orders o WHERE o.supplier_id = s.supplier_id) AS orders
    FROM suppliers s
), merged AS (
    SELECT min(supplier_id) AS survivor, any_value(supp_mobile_number ORDER BY supplier_id) AS mobile,
           any_value(supp_phone_number ORDER BY supplier_id) AS phone, count(*) AS merged_count,
           sum(orders)::BIGINT AS order_count
    FROM folded
    GROUP BY parts, if(list_contains(parts, ''), supplier_id, NULL)
)
SELECT s.* REPLACE (mobile AS supp_mobile_number, phone AS supp_phone_number), merged_count, order_count
FROM merged JOIN suppliers s ON supplier_id = survivor
