-- uses: added_payments
SELECT payment_id, src_seq, order_ref, invoice_amount AS raw_invoice_amount, booked_amount AS loaded_amount,
       invoice_amount_corrected AS corrected_amount,
       (booked_amount - invoice_amount_corrected)::DECIMAL(38, 0) AS overstated_by
FROM added_payments
WHERE booked_amount IS DISTINCT FROM invoice_amount_corrected
