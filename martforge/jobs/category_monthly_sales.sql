-- Per product category and purchase month: units, goods value and distinct orders.
-- uses: cleaned_tables
, months AS (
  SELECT DISTINCT order_id, strftime(order_purchase_timestamp, '%Y-%m') AS month
  FROM orders_c WHERE order_id IS NOT NULL
)
SELECT p.product_category_name, m.month, sum(i.product_counter) AS units,
  CAST(sum(i.price * i.product_counter) AS DECIMAL(38, 2)) AS goods_value,
  count(DISTINCT i.order_id) AS orders
FROM items_c i JOIN shop_products p ON i.product_id = p.product_id
JOIN months m ON i.order_id = m.order_id
GROUP BY p.product_category_name, m.month
