-- Row counts of the eleven cleaned tables.
-- uses: cleaned_tables
SELECT 'orders' AS table_name, count(*) AS row_count FROM orders_c
UNION ALL SELECT 'order_status_types', count(*) FROM status_types
UNION ALL SELECT 'items', count(*) FROM items_c
UNION ALL SELECT 'reviews', count(*) FROM reviews_c
UNION ALL SELECT 'payments', count(*) FROM payments_c
UNION ALL SELECT 'payment_types', count(*) FROM payment_types
UNION ALL SELECT 'geolocation', count(*) FROM geo_c
UNION ALL SELECT 'customers', count(*) FROM shop_customers
UNION ALL SELECT 'sellers', count(*) FROM shop_sellers
UNION ALL SELECT 'translation', count(*) FROM translation_c
UNION ALL SELECT 'products', count(*) FROM shop_products
