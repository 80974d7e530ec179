SELECT DISTINCT r.ingestion_date, r.order_id, r.order_purchase_timestamp, r.order_status
FROM raw_orders r
JOIN (SELECT ingestion_date,
             coalesce(max(day_max) OVER (ORDER BY ingestion_date
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                      TIMESTAMP '1970-01-01 00:00:00') - INTERVAL 72 HOURS AS bound
      FROM (SELECT ingestion_date,
                   max(CAST(NULLIF(order_purchase_timestamp, '') AS TIMESTAMP)) AS day_max
            FROM raw_orders GROUP BY 1) d) b ON b.ingestion_date = r.ingestion_date
WHERE NULLIF(r.order_purchase_timestamp, '') IS NULL
   OR CAST(NULLIF(r.order_purchase_timestamp, '') AS TIMESTAMP) < b.bound
