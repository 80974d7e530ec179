-- uses: monthly_rollup
SELECT year_month,
       CASE WHEN order_count = 0 THEN NULL ELSE CAST(CAST((2 * 10000 * canceled_orders + order_count)
            // (2 * order_count) AS DOUBLE) / 10000 AS DECIMAL(10,4)) END AS cancel_rate,
       CASE WHEN order_count = 0 THEN NULL ELSE CAST(CAST((2 * 10000 * late_orders + order_count)
            // (2 * order_count) AS DOUBLE) / 10000 AS DECIMAL(10,4)) END AS late_rate
FROM monthly_rollup
