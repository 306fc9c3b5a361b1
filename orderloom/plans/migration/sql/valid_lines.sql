-- uses: feed
SELECT * FROM feed
WHERE row_kind = 'line' AND length(order_ref) <= 14 AND length(order_description) <= 100
  AND order_status IN ('Received', 'Cancelled') AND line_amount IS NOT NULL
  AND (invoice_reference IS NULL
       OR length(invoice_reference) <= 22 AND invoice_day IS NOT NULL AND booked_amount IS NOT NULL
          AND invoice_status IN ('Paid', 'Pending')
          AND coalesce(length(invoice_hold_reason), 0) <= 100 AND coalesce(length(invoice_description), 0) <= 50)
