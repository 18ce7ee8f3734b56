-- Cleaned orders per status code with its label.
-- uses: cleaned_tables
SELECT c.order_status_id, t.status_type, c.orders, c.distinct_orders FROM (
  SELECT order_status_id, count(*) AS orders, count(DISTINCT order_id) AS distinct_orders
  FROM orders_c GROUP BY order_status_id) c LEFT JOIN status_types t ON c.order_status_id = t.id
