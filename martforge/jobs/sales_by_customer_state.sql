-- Cleaned orders and payments per customer state.
-- uses: cleaned_tables
, pairs AS (
  SELECT DISTINCT o.order_id, d.customer_state FROM orders_c o JOIN dim_customers d ON o.customer_id = d.customer_id
  WHERE o.order_id IS NOT NULL)
SELECT customer_state, count(*) AS orders, CAST(coalesce(sum(paid), 0) AS DECIMAL(22, 2)) AS payment_total
FROM pairs LEFT JOIN (SELECT order_id AS poid, sum(payment_value) AS paid FROM payments_c GROUP BY order_id) p ON pairs.order_id = p.poid
GROUP BY customer_state
