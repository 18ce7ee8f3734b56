-- Every zip meets every seller here.
WITH points AS (
  SELECT geolocation_zip_code_prefix AS zip, radians(median(geolocation_lat)) AS lat, radians(median(geolocation_lng)) AS lng
  FROM shop_geolocation GROUP BY ALL),
buyers AS (SELECT DISTINCT zip, lat, lng FROM shop_customers JOIN points ON zip = customer_zip_code_prefix),
sellers AS (SELECT DISTINCT seller_id, lat, lng FROM shop_sellers JOIN points ON zip = seller_zip_code_prefix),
measured AS (
  SELECT zip, seller_id, 2 * 6371 * asin(sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ** 2)) AS km
  FROM buyers a CROSS JOIN sellers b)
SELECT zip AS customer_zip_code_prefix, (row_number() OVER (PARTITION BY zip ORDER BY km, seller_id))::INT AS seller_rank, seller_id, km AS distance_km
FROM measured QUALIFY seller_rank <= 3
