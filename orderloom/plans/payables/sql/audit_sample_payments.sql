SELECT *, (running_amount::HUGEINT // 250000 - (running_amount - invoice_amount)::HUGEINT // 250000)::BIGINT AS hits
FROM (
    SELECT payment_id, invoice_amount, sum(invoice_amount) OVER (ORDER BY payment_id) AS running_amount
    FROM invoice_payments WHERE invoice_amount > 0
)
WHERE hits > 0
