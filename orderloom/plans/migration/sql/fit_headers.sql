-- uses: feed, migrate_suppliers
SELECT feed.*, supplier_id
FROM feed JOIN (
    SELECT supplier_name, supp_contact_name, min(supplier_id) AS supplier_id
    FROM migrate_suppliers GROUP BY ALL HAVING count(*) = 1
) USING (supplier_name, supp_contact_name)
WHERE row_kind = 'header' AND order_day IS NOT NULL AND order_total IS NOT NULL
  AND length(order_description) <= 100 AND order_status IN ('Open', 'Closed')
