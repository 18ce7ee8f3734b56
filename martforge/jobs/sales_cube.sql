-- Sales with every subtotal over calendar, category and seller state.
-- uses: cleaned_tables
, sales AS (
  SELECT order_id, year(bought) AS year, quarter(bought) AS quarter, month(bought) AS month, product_category_name,
    seller_state, product_counter, price * product_counter AS value
  FROM items_c
  JOIN (SELECT order_id, min(order_purchase_timestamp) AS bought FROM orders_c GROUP BY order_id) USING (order_id)
  JOIN (SELECT seller_id, min(seller_state) AS seller_state FROM shop_sellers GROUP BY seller_id) USING (seller_id)
  JOIN (SELECT product_id, min(product_category_name) AS product_category_name FROM shop_products GROUP BY product_id)
    USING (product_id))
SELECT CASE WHEN grouping(month) = 0 THEN 'month' WHEN grouping(quarter) = 0 THEN 'quarter'
    WHEN grouping(year) = 0 THEN 'year' ELSE 'all' END AS time_level, year, quarter, month,
  grouping(product_category_name) = 0 AS by_category, product_category_name,
  grouping(seller_state) = 0 AS by_state, seller_state,
  sum(product_counter)::BIGINT AS units, coalesce(sum(value), 0) AS goods_value, count(DISTINCT order_id) AS orders
FROM sales GROUP BY ROLLUP (year, quarter, month), CUBE (product_category_name, seller_state)
