-- uses: stg_order_payments
SELECT payment_type, payment_installments, count(*) AS payment_count,
       CAST(sum(payment_value) AS DECIMAL(20,2)) AS payment_value
FROM stg_order_payments GROUP BY 1, 2
