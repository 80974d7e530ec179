-- uses: stg_order_payments
int_order_payments_agg AS (
  SELECT p.order_id, CAST(sum(p.payment_value) AS DECIMAL(20,2)) AS total_payment_value,
         max(p.payment_installments) AS max_installments, count(*) AS payment_count,
         (SELECT q.payment_type FROM stg_order_payments q
          WHERE q.order_id = p.order_id AND q.payment_value IS NOT NULL
          ORDER BY q.payment_value DESC, q.payment_sequential ASC LIMIT 1) AS primary_payment_type
  FROM stg_order_payments p GROUP BY p.order_id
)
