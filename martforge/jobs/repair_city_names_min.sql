-- Raw geolocation with unknown customer city spellings written over, smallest first.
WITH known AS (
  SELECT DISTINCT geolocation_city FROM shop_geolocation
  WHERE geolocation_zip_code_prefix IN (SELECT customer_zip_code_prefix FROM shop_customers)
), cand AS (
  SELECT z, min(c) AS c FROM (
    SELECT DISTINCT customer_zip_code_prefix AS z, customer_city AS c FROM shop_customers
    WHERE customer_city IS NOT NULL AND customer_zip_code_prefix IS NOT NULL
      AND customer_city NOT IN (SELECT geolocation_city FROM known))
  GROUP BY z
)
SELECT g.geolocation_zip_code_prefix, g.geolocation_lat, g.geolocation_lng,
       coalesce(k.c, g.geolocation_city) AS geolocation_city, g.geolocation_state
FROM shop_geolocation g LEFT JOIN cand k ON g.geolocation_zip_code_prefix = k.z
