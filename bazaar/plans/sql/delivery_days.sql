-- uses: fct_orders
SELECT order_id, delivery_days FROM fct_orders
