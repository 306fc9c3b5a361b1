-- uses: migrate_orders
SELECT * FROM (
    SELECT h.src_seq,
           unnest(['order_date', 'order_total_amount', 'supplier_id', 'order_description', 'order_status'])
               AS column_name,
           order_ref,
           unnest([o.order_date::TEXT, o.order_total_amount::TEXT, o.supplier_id::TEXT, o.order_description,
               o.order_status])
               AS kept_value,
           unnest([h.order_day::TEXT, h.order_total::TEXT, h.supplier_id::TEXT, h.order_description, h.order_status])
               AS offered_value
    FROM fit_headers h JOIN migrate_orders o USING (order_ref)
)
WHERE kept_value <> offered_value
