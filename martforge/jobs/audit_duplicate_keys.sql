-- Repeated order and customer IDs.
-- uses: cleaned_tables
SELECT 'orders.order_id' AS source, order_id AS key_value, count(order_id) AS n FROM orders_s GROUP BY order_id HAVING count(order_id) > 1
UNION ALL SELECT 'orders.customer_id', customer_id, count(customer_id) FROM orders_s GROUP BY customer_id HAVING count(customer_id) > 1
UNION ALL SELECT 'customers.customer_id', customer_id, count(customer_id) FROM shop_customers GROUP BY customer_id HAVING count(customer_id) > 1
