-- uses: fct_orders
SELECT order_id, order_status, order_purchase_timestamp, gmv, is_late_delivery FROM fct_orders
WHERE order_purchase_timestamp >= TIMESTAMP '2017-11-20 00:00:00'
  AND order_purchase_timestamp < TIMESTAMP '2018-01-10 00:00:00'
