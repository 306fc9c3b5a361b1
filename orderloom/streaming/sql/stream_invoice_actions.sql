-- uses: feed
SELECT order_parent_ref, invoice_reference, count(*) AS entry_count,
       count(*) FILTER (invoice_status = 'Paid') AS paid_count,
       count(*) FILTER (invoice_status = 'Pending') AS pending_count,
       CASE WHEN paid_count = entry_count THEN 'OK' WHEN pending_count > 0 THEN 'To follow up'
            ELSE 'To verify' END AS action
FROM (
    SELECT DISTINCT ON (order_ref, order_description, invoice_reference, line_amount) *
    FROM feed
    WHERE row_kind = 'line' AND order_description IS NOT NULL AND invoice_reference IS NOT NULL
        AND line_amount IS NOT NULL
    ORDER BY sent_at DESC NULLS LAST, src_seq DESC
)
GROUP BY order_parent_ref, invoice_reference
