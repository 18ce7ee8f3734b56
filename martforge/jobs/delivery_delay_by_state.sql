-- Delivered, late and mean delay per customer state.
-- uses: cleaned_tables
, t AS (
  SELECT DISTINCT o.order_id, d.customer_state,
    datediff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS delay
  FROM orders_c o JOIN dim_customers d ON o.customer_id = d.customer_id
  WHERE o.order_status_id = 7 AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL)
SELECT customer_state, count(*) AS delivered, count(*) FILTER (WHERE delay > 0) AS late,
  avg(delay) AS mean_delay_days FROM t GROUP BY customer_state
