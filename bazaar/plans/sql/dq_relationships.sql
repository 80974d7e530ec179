-- uses: stg_orders, stg_order_items
SELECT i.order_id, i.order_item_id FROM stg_order_items i
WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = i.order_id)
