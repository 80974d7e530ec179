-- uses: stg_orders, stg_order_payments
SELECT year_month, payment_type, payment_count, payment_value,
       CASE WHEN month_total IS NULL OR month_total = 0 OR payment_value IS NULL THEN NULL
            ELSE CAST(CAST((2 * 10000 * CAST(payment_value * 100 AS HUGEINT)
                            + CAST(month_total * 100 AS HUGEINT))
                           // (2 * CAST(month_total * 100 AS HUGEINT)) AS DOUBLE) / 10000
                      AS DECIMAL(10,4)) END AS value_share
FROM (
  SELECT *, sum(payment_value) OVER (PARTITION BY year_month) AS month_total
  FROM (SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS year_month, p.payment_type,
               count(*) AS payment_count, CAST(sum(p.payment_value) AS DECIMAL(20,2)) AS payment_value
        FROM stg_order_payments p JOIN stg_orders o ON o.order_id = p.order_id
        GROUP BY 1, 2) g
) w
