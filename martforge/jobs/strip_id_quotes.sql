-- Every order and item product ID before and after removing quotes.
SELECT 'shop_orders' AS source, 'order_id' AS column_name, order_id AS original, replace(order_id, '"', '') AS stripped FROM shop_orders
UNION ALL SELECT 'shop_order_items', 'order_id', order_id, replace(order_id, '"', '') FROM shop_order_items
UNION ALL SELECT 'shop_order_items', 'product_id', product_id, replace(product_id, '"', '') FROM shop_order_items
UNION ALL SELECT 'shop_payments', 'order_id', order_id, replace(order_id, '"', '') FROM shop_payments
UNION ALL SELECT 'shop_reviews', 'order_id', order_id, replace(order_id, '"', '') FROM shop_reviews
