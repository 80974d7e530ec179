SELECT newest, CAST(epoch(TIMESTAMP '2018-10-19 12:00:00') - epoch(newest) AS BIGINT) AS age_seconds,
       CASE WHEN newest IS NULL THEN 'error'
            WHEN epoch(TIMESTAMP '2018-10-19 12:00:00') - epoch(newest) <= 36 * 3600 THEN 'pass'
            WHEN epoch(TIMESTAMP '2018-10-19 12:00:00') - epoch(newest) <= 72 * 3600 THEN 'warn'
            ELSE 'error' END AS status
FROM (SELECT max(CAST(NULLIF(order_purchase_timestamp, '') AS TIMESTAMP)) AS newest FROM raw_orders) t
