-- People with more than one cleaned order.
-- uses: cleaned_tables
SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS orders, count(DISTINCT o.customer_id) AS customer_ids
FROM orders_c o JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM shop_customers) c ON o.customer_id = c.customer_id
GROUP BY c.customer_unique_id HAVING count(DISTINCT o.order_id) > 1
