-- uses: stg_orders
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month, count(*) AS orders,
       avg((epoch(order_approved_at) - epoch(order_purchase_timestamp)) / 3600.0) AS avg_approval_hours,
       avg((epoch(order_delivered_carrier_date) - epoch(order_approved_at)) / 3600.0) AS avg_handover_hours,
       avg((epoch(order_delivered_customer_date) - epoch(order_delivered_carrier_date)) / 3600.0)
         AS avg_transit_hours,
       avg((epoch(order_delivered_customer_date) - epoch(order_estimated_delivery_date)) / 3600.0 / 24.0)
         AS avg_days_vs_estimate
FROM stg_orders GROUP BY 1
