-- uses: fct_orders
SELECT order_id, is_late_delivery FROM fct_orders
