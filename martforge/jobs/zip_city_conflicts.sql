-- Zips whose points name several cities.
SELECT geolocation_zip_code_prefix, count(*) AS points, count(DISTINCT geolocation_city) AS distinct_cities,
  min(geolocation_city) AS first_city, max(geolocation_city) AS last_city
FROM shop_geolocation GROUP BY geolocation_zip_code_prefix HAVING count(DISTINCT geolocation_city) > 1
