-- uses: stg_orders, int_order_items_agg, int_order_payments_agg
SELECT order_id, o.order_status, i.total_order_value, p.total_payment_value,
       CAST(coalesce(p.total_payment_value, 0) - coalesce(i.total_order_value, 0) AS DECIMAL(22,2)) AS difference
FROM int_order_items_agg i FULL JOIN int_order_payments_agg p USING (order_id) LEFT JOIN stg_orders o USING (order_id)
WHERE coalesce(p.total_payment_value, 0) <> coalesce(i.total_order_value, 0)
