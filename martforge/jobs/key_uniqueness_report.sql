-- Rows, distinct rows, NULL keys and repeated keys per raw table.
SELECT 'shop_orders' AS table_name, 'order_id' AS key_columns, (SELECT count(*) FROM shop_orders) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS distinct_rows,
  (SELECT count(*) FROM shop_orders WHERE order_id IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT DISTINCT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS distinct_keys,
  (SELECT count(*) FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'shop_order_items' AS table_name, 'order_id,order_item_id' AS key_columns, (SELECT count(*) FROM shop_order_items) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_order_items)) AS distinct_rows,
  (SELECT count(*) FROM shop_order_items WHERE order_id IS NULL OR order_item_id IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM shop_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)) AS distinct_keys,
  (SELECT count(*) FROM (SELECT order_id, order_item_id FROM shop_order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL GROUP BY order_id, order_item_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'shop_payments' AS table_name, 'order_id,payment_sequential' AS key_columns, (SELECT count(*) FROM shop_payments) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_payments)) AS distinct_rows,
  (SELECT count(*) FROM shop_payments WHERE order_id IS NULL OR payment_sequential IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM shop_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL)) AS distinct_keys,
  (SELECT count(*) FROM (SELECT order_id, payment_sequential FROM shop_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL GROUP BY order_id, payment_sequential HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'shop_reviews' AS table_name, 'review_id' AS key_columns, (SELECT count(*) FROM shop_reviews) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_reviews)) AS distinct_rows,
  (SELECT count(*) FROM shop_reviews WHERE review_id IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT DISTINCT review_id FROM shop_reviews WHERE review_id IS NOT NULL)) AS distinct_keys,
  (SELECT count(*) FROM (SELECT review_id FROM shop_reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_id' AS key_columns, (SELECT count(*) FROM shop_customers) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS distinct_rows,
  (SELECT count(*) FROM shop_customers WHERE customer_id IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)) AS distinct_keys,
  (SELECT count(*) FROM (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'shop_sellers' AS table_name, 'seller_id' AS key_columns, (SELECT count(*) FROM shop_sellers) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_sellers)) AS distinct_rows,
  (SELECT count(*) FROM shop_sellers WHERE seller_id IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM shop_sellers WHERE seller_id IS NOT NULL)) AS distinct_keys,
  (SELECT count(*) FROM (SELECT seller_id FROM shop_sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'shop_geolocation' AS table_name, 'geolocation_zip_code_prefix' AS key_columns, (SELECT count(*) FROM shop_geolocation) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_geolocation)) AS distinct_rows,
  (SELECT count(*) FROM shop_geolocation WHERE geolocation_zip_code_prefix IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT DISTINCT geolocation_zip_code_prefix FROM shop_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL)) AS distinct_keys,
  (SELECT count(*) FROM (SELECT geolocation_zip_code_prefix FROM shop_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY geolocation_zip_code_prefix HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'shop_products' AS table_name, 'product_id' AS key_columns, (SELECT count(*) FROM shop_products) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products)) AS distinct_rows,
  (SELECT count(*) FROM shop_products WHERE product_id IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT DISTINCT product_id FROM shop_products WHERE product_id IS NOT NULL)) AS distinct_keys,
  (SELECT count(*) FROM (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL
SELECT 'shop_category_translation' AS table_name, 'product_category_name' AS key_columns, (SELECT count(*) FROM shop_category_translation) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_category_translation)) AS distinct_rows,
  (SELECT count(*) FROM shop_category_translation WHERE product_category_name IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT DISTINCT product_category_name FROM shop_category_translation WHERE product_category_name IS NOT NULL)) AS distinct_keys,
  (SELECT count(*) FROM (SELECT product_category_name FROM shop_category_translation WHERE product_category_name IS NOT NULL GROUP BY product_category_name HAVING count(*) > 1)) AS repeated_keys
