-- uses: cleaned_tables
, points AS (
  SELECT geolocation_zip_code_prefix AS zip, radians(median(geolocation_lat)) AS lat, radians(median(geolocation_lng)) AS lng
  FROM shop_geolocation GROUP BY ALL),
freight AS (
  SELECT order_id, seller_id, sum(freight_value) AS freight
  FROM (SELECT DISTINCT * REPLACE (replace(order_id, '"', '') AS order_id, replace(product_id, '"', '') AS product_id) FROM shop_order_items)
  GROUP BY ALL),
shipments AS (
  SELECT DISTINCT o.order_id, f.seller_id, s.seller_zip_code_prefix AS seller_zip, c.customer_zip_code_prefix AS buyer_zip,
    o.order_purchase_timestamp AS bought, o.order_delivered_customer_date AS arrived, f.freight
  FROM orders_c o JOIN freight f USING (order_id) JOIN shop_customers c USING (customer_id) JOIN shop_sellers s USING (seller_id)),
measured AS (
  SELECT *, 2 * 6371 * asin(sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ** 2)) AS km
  FROM shipments LEFT JOIN points a ON a.zip = seller_zip LEFT JOIN points b ON b.zip = buyer_zip)
SELECT (floor(km / 100) * 100)::INT AS distance_from_km, count(*) AS shipments, avg(freight::DOUBLE) AS mean_freight,
  avg(arrived::DATE - bought::DATE) AS mean_delivery_days
FROM measured GROUP BY ALL
