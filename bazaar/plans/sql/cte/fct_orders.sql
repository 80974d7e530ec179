-- uses: stg_orders, stg_customers, int_order_items_agg, int_order_payments_agg, int_order_reviews_dedup
fct_orders AS (
  SELECT o.order_id, c.customer_unique_id, c.customer_state, o.order_status,
         o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_customer_date,
         o.order_estimated_delivery_date,
         CAST(CASE WHEN o.order_status IS NOT NULL
                    AND o.order_status NOT IN ('canceled', 'unavailable')
                   THEN coalesce(i.total_order_value, 0) ELSE 0 END AS DECIMAL(21,2)) AS gmv,
         coalesce(i.item_count, 0) AS item_count,
         CAST(coalesce(i.total_item_price, 0) AS DECIMAL(20,2)) AS total_item_price,
         CAST(coalesce(i.total_freight_value, 0) AS DECIMAL(20,2)) AS total_freight_value,
         p.total_payment_value, p.max_installments, p.primary_payment_type, r.review_score,
         CASE WHEN o.order_delivered_customer_date IS NULL THEN NULL
              WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN TRUE
              ELSE FALSE END AS is_late_delivery,
         CAST(trunc((epoch(o.order_delivered_customer_date) - epoch(o.order_purchase_timestamp))
                    / 86400) AS BIGINT) AS delivery_days
  FROM stg_orders o
  LEFT JOIN int_order_items_agg i ON i.order_id = o.order_id
  LEFT JOIN int_order_payments_agg p ON p.order_id = o.order_id
  LEFT JOIN int_order_reviews_dedup r ON r.order_id = o.order_id
  LEFT JOIN stg_customers c ON c.customer_id = o.customer_id
)
