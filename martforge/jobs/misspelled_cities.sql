WITH seen AS (
  SELECT customer_city AS city, customer_zip_code_prefix AS zip FROM shop_customers
  UNION ALL SELECT seller_city, seller_zip_code_prefix FROM shop_sellers
  UNION ALL SELECT geolocation_city, geolocation_zip_code_prefix FROM shop_geolocation),
cities AS (SELECT city, count(*) AS n, list(DISTINCT zip) AS zips, length(city) AS size FROM seen WHERE city IS NOT NULL GROUP BY city),
shorter AS (SELECT city, n, zips, size, i, substring(city, 1, i - 1) || substring(city, i + 1) AS rest FROM cities, unnest(range(1, size + 1)) AS r(i)),
pairs AS (
  SELECT a.city AS a, b.city AS b FROM shorter a JOIN shorter b ON a.i = b.i AND a.rest = b.rest AND a.city < b.city
  UNION SELECT least(a.city, b.city), greatest(a.city, b.city) FROM shorter a JOIN cities b ON a.rest = b.city)
SELECT a AS city_a, b AS city_b, x.n AS rows_a, y.n AS rows_b, len(list_intersect(x.zips, y.zips)) AS shared_zips
FROM pairs JOIN cities x ON x.city = a JOIN cities y ON y.city = b
