-- uses: stg_orders
SELECT order_id, order_purchase_timestamp FROM stg_orders
WHERE order_purchase_timestamp >= (
  SELECT coalesce(max(CAST(NULLIF(order_purchase_timestamp, '') AS TIMESTAMP)),
                  TIMESTAMP '1970-01-01 00:00:00') - INTERVAL 72 HOURS
  FROM (SELECT *, row_number() OVER (
          PARTITION BY order_id
          ORDER BY ingestion_date DESC, customer_id ASC NULLS LAST, order_status ASC NULLS LAST,
                   order_purchase_timestamp ASC NULLS LAST, order_approved_at ASC NULLS LAST,
                   order_delivered_carrier_date ASC NULLS LAST,
                   order_delivered_customer_date ASC NULLS LAST,
                   order_estimated_delivery_date ASC NULLS LAST) AS rn
        FROM raw_orders WHERE ingestion_date < '2018-06-01') t
  WHERE rn = 1)
