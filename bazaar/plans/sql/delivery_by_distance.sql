-- uses: fct_order_items, fct_orders, stg_sellers, stg_customers
WITH points AS (
  SELECT geolocation_zip_code_prefix AS zip, avg(TRY_CAST(geolocation_lat AS DOUBLE)) AS lat,
         avg(TRY_CAST(geolocation_lng AS DOUBLE)) AS lng FROM raw_geolocation GROUP BY 1),
shipments AS (
  SELECT order_id, seller_id, customer_id, sum(freight_value) AS freight FROM fct_order_items GROUP BY ALL),
placed AS (
  SELECT s.freight, o.is_late_delivery AS late, o.delivery_days AS days,
         CAST(floor(2 * 6371 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
              + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2))) / 100) * 100
              AS INT) AS distance_from_km
  FROM shipments s JOIN fct_orders o USING (order_id)
  LEFT JOIN stg_sellers e ON e.seller_id = s.seller_id LEFT JOIN points a ON a.zip = e.seller_zip_code_prefix
  LEFT JOIN stg_customers c ON c.customer_id = s.customer_id LEFT JOIN points b ON b.zip = c.customer_zip_code_prefix)
SELECT distance_from_km, count(*) AS shipments, CAST(sum(freight) AS DOUBLE) / nullif(count(freight), 0) AS avg_freight,
       count(late) AS delivered, avg(days) AS avg_delivery_days,
       CAST(round(count(*) FILTER (late)::DECIMAL(18,8) / nullif(count(late), 0), 4) AS DECIMAL(10,4)) AS late_rate
FROM placed GROUP BY 1
