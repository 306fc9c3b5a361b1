WITH RECURSIVE holdings AS (
    SELECT supplier_id, unnest(['name:' || nullif(upper(trim(supplier_name, ' ')), ''),
                                'email:' || nullif(upper(trim(supp_email, ' ')), ''),
                                'number:' || nullif(replace(supp_mobile_number, ' ', ''), ''),
                                'number:' || nullif(replace(supp_phone_number, ' ', ''), '')]) AS token
    FROM suppliers
), links AS (
    SELECT DISTINCT a.supplier_id AS source, b.supplier_id AS target FROM holdings a JOIN holdings b USING (token)
), reach AS (
    SELECT supplier_id, supplier_id AS other FROM suppliers
    UNION
    SELECT supplier_id, target FROM reach JOIN links ON source = other
)
SELECT reach.supplier_id, min(other) AS group_id, count(DISTINCT other) AS group_size,
       coalesce(sum(order_total_amount), 0) AS group_spend
FROM reach LEFT JOIN purchase_orders o ON o.supplier_id = other
GROUP BY reach.supplier_id
