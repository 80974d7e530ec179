-- uses: fct_orders
SELECT order_id, order_status, gmv FROM fct_orders
