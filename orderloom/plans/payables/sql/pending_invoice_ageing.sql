-- uses: payment_facts
SELECT supplier_id, count(*) AS pending_count, max(age)::INT AS oldest_days,
       sum(if(age <= 30, invoice_amount, 0)) AS days_0_30,
       sum(if(age BETWEEN 31 AND 60, invoice_amount, 0)) AS days_31_60,
       sum(if(age BETWEEN 61 AND 90, invoice_amount, 0)) AS days_61_90,
       sum(if(age > 90, invoice_amount, 0)) AS days_over_90
FROM (SELECT *, DATE '2022-08-31' - invoice_date AS age FROM payment_facts)
WHERE invoice_status = 'Pending' AND age >= 0
GROUP BY supplier_id
