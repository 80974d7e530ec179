-- uses: stg_order_items
SELECT order_id, order_item_id, price FROM stg_order_items WHERE price < 0
