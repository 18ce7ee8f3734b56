-- Null and orphan child keys per reference between raw tables.
SELECT 'shop_order_items.order_id->shop_orders.order_id' AS relation, count(*) AS child_rows,
  count(*) FILTER (WHERE k IS NULL) AS null_keys,
  count(*) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT replace(order_id, '"', '') FROM shop_orders WHERE order_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT k) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT replace(order_id, '"', '') FROM shop_orders WHERE order_id IS NOT NULL)) AS orphan_keys
FROM (SELECT replace(order_id, '"', '') AS k FROM shop_order_items)
UNION ALL
SELECT 'shop_payments.order_id->shop_orders.order_id' AS relation, count(*) AS child_rows,
  count(*) FILTER (WHERE k IS NULL) AS null_keys,
  count(*) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT replace(order_id, '"', '') FROM shop_orders WHERE order_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT k) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT replace(order_id, '"', '') FROM shop_orders WHERE order_id IS NOT NULL)) AS orphan_keys
FROM (SELECT replace(order_id, '"', '') AS k FROM shop_payments)
UNION ALL
SELECT 'shop_reviews.order_id->shop_orders.order_id' AS relation, count(*) AS child_rows,
  count(*) FILTER (WHERE k IS NULL) AS null_keys,
  count(*) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT replace(order_id, '"', '') FROM shop_orders WHERE order_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT k) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT replace(order_id, '"', '') FROM shop_orders WHERE order_id IS NOT NULL)) AS orphan_keys
FROM (SELECT replace(order_id, '"', '') AS k FROM shop_reviews)
UNION ALL
SELECT 'shop_order_items.product_id->shop_products.product_id' AS relation, count(*) AS child_rows,
  count(*) FILTER (WHERE k IS NULL) AS null_keys,
  count(*) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT replace(product_id, '"', '') FROM shop_products WHERE product_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT k) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT replace(product_id, '"', '') FROM shop_products WHERE product_id IS NOT NULL)) AS orphan_keys
FROM (SELECT replace(product_id, '"', '') AS k FROM shop_order_items)
UNION ALL
SELECT 'shop_order_items.seller_id->shop_sellers.seller_id' AS relation, count(*) AS child_rows,
  count(*) FILTER (WHERE k IS NULL) AS null_keys,
  count(*) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT seller_id FROM shop_sellers WHERE seller_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT k) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT seller_id FROM shop_sellers WHERE seller_id IS NOT NULL)) AS orphan_keys
FROM (SELECT seller_id AS k FROM shop_order_items)
UNION ALL
SELECT 'shop_orders.customer_id->shop_customers.customer_id' AS relation, count(*) AS child_rows,
  count(*) FILTER (WHERE k IS NULL) AS null_keys,
  count(*) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)) AS orphan_rows,
  count(DISTINCT k) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)) AS orphan_keys
FROM (SELECT customer_id AS k FROM shop_orders)
UNION ALL
SELECT 'shop_customers.customer_zip_code_prefix->shop_geolocation.geolocation_zip_code_prefix' AS relation, count(*) AS child_rows,
  count(*) FILTER (WHERE k IS NULL) AS null_keys,
  count(*) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT geolocation_zip_code_prefix FROM shop_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL)) AS orphan_rows,
  count(DISTINCT k) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT geolocation_zip_code_prefix FROM shop_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL)) AS orphan_keys
FROM (SELECT customer_zip_code_prefix AS k FROM shop_customers)
UNION ALL
SELECT 'shop_sellers.seller_zip_code_prefix->shop_geolocation.geolocation_zip_code_prefix' AS relation, count(*) AS child_rows,
  count(*) FILTER (WHERE k IS NULL) AS null_keys,
  count(*) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT geolocation_zip_code_prefix FROM shop_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL)) AS orphan_rows,
  count(DISTINCT k) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT geolocation_zip_code_prefix FROM shop_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL)) AS orphan_keys
FROM (SELECT seller_zip_code_prefix AS k FROM shop_sellers)
UNION ALL
SELECT 'shop_products.product_category_name->shop_category_translation.product_category_name' AS relation, count(*) AS child_rows,
  count(*) FILTER (WHERE k IS NULL) AS null_keys,
  count(*) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT product_category_name FROM shop_category_translation WHERE product_category_name IS NOT NULL)) AS orphan_rows,
  count(DISTINCT k) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT product_category_name FROM shop_category_translation WHERE product_category_name IS NOT NULL)) AS orphan_keys
FROM (SELECT product_category_name AS k FROM shop_products)
