-- Zip-only rows appended to the raw geolocation.
WITH sell AS (
  SELECT seller_zip_code_prefix AS z FROM shop_sellers
  WHERE seller_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM shop_geolocation)
), cust AS (
  SELECT DISTINCT customer_zip_code_prefix AS z FROM shop_customers
  WHERE customer_zip_code_prefix NOT IN (
    SELECT geolocation_zip_code_prefix FROM shop_geolocation UNION ALL SELECT z FROM sell)
)
SELECT 'sellers' AS source, z AS geolocation_zip_code_prefix FROM sell
UNION ALL SELECT 'customers', z FROM cust
