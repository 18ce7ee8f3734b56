-- Distinct geolocation cities at customer zips.
SELECT DISTINCT geolocation_city FROM shop_geolocation
WHERE geolocation_zip_code_prefix IN (SELECT customer_zip_code_prefix FROM shop_customers)
