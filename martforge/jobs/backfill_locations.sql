-- Customer, then seller, locations appended to geolocation.
-- uses: cleaned_tables
SELECT 'customers' AS source, z AS geolocation_zip_code_prefix, c AS geolocation_city, s AS geolocation_state FROM geo_cust_bf
UNION ALL SELECT 'sellers', z, c, s FROM geo_sell_bf
