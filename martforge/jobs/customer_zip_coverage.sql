-- Customers with unknown zips per state.
WITH z AS (SELECT DISTINCT geolocation_zip_code_prefix AS z FROM shop_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL),
m AS (SELECT c.*, z.z IS NULL AS missing FROM shop_customers c LEFT JOIN z ON c.customer_zip_code_prefix = z.z)
SELECT customer_state, count(*) AS customers, count(*) FILTER (WHERE missing) AS missing,
  count(DISTINCT customer_zip_code_prefix) FILTER (WHERE missing) AS missing_zips
FROM m GROUP BY customer_state
