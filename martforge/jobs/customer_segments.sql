-- Buyers with scores by the share of buyers that are strictly worse.
-- uses: cleaned_tables
, owned AS (
  SELECT DISTINCT customer_unique_id, order_id, order_purchase_timestamp::DATE AS day
  FROM orders_c JOIN shop_customers USING (customer_id) WHERE customer_unique_id IS NOT NULL),
paid AS (SELECT order_id, sum(payment_value) AS paid FROM (SELECT DISTINCT * FROM payments_c) GROUP BY order_id),
spent AS (
  SELECT customer_unique_id, coalesce(sum(paid), 0) AS paid_total
  FROM (SELECT DISTINCT customer_unique_id, order_id FROM owned) LEFT JOIN paid USING (order_id) GROUP BY customer_unique_id),
people AS (
  SELECT customer_unique_id, ((SELECT max(order_purchase_timestamp::DATE) FROM orders_c) - max(day))::INT AS recency_days,
    count(DISTINCT order_id) AS orders, any_value(paid_total) AS paid_total
  FROM owned JOIN spent USING (customer_unique_id) GROUP BY customer_unique_id)
SELECT customer_unique_id, recency_days, orders, paid_total,
  1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
  1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency_score,
  1 + 5 * (rank() OVER (ORDER BY paid_total) - 1) // count(*) OVER () AS value_score
FROM people
