-- Distinct customer and seller locations.
SELECT DISTINCT 'customers' AS source, customer_zip_code_prefix AS zip_code_prefix, customer_city AS city, customer_state AS state FROM shop_customers
UNION ALL
SELECT DISTINCT 'sellers', seller_zip_code_prefix, seller_city, seller_state FROM shop_sellers
