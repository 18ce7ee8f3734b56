-- Orders per seller and status code, with the share of canceled or unavailable orders.
-- uses: cleaned_tables
SELECT seller_id, order_status_id, count(DISTINCT order_id) AS orders, any_value(seller_orders) AS seller_orders,
  any_value(lost) / any_value(seller_orders) AS cancellation_rate
FROM items_c JOIN orders_c USING (order_id) JOIN (
  SELECT seller_id, count(DISTINCT order_id) AS seller_orders,
    count(DISTINCT CASE WHEN order_status_id IN (3, 6) THEN order_id END) AS lost
  FROM items_c JOIN orders_c USING (order_id) GROUP BY seller_id) USING (seller_id)
GROUP BY seller_id, order_status_id
