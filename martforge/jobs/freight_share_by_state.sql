-- Per customer state: goods value, freight and freight as a share of goods value.
-- uses: cleaned_tables
, owners AS (SELECT DISTINCT order_id, customer_id FROM orders_c WHERE order_id IS NOT NULL),
states AS (SELECT DISTINCT customer_id, customer_state FROM dim_customers),
sums AS (
  SELECT s.customer_state,
    CAST(coalesce(sum(i.price * i.product_counter), 0) AS DECIMAL(38, 2)) AS goods_value,
    CAST(coalesce(sum(i.freight_value * i.product_counter), 0) AS DECIMAL(38, 2)) AS freight_value
  FROM items_c i JOIN owners o ON i.order_id = o.order_id JOIN states s ON o.customer_id = s.customer_id
  GROUP BY s.customer_state
)
SELECT customer_state, goods_value, freight_value,
  CASE WHEN goods_value > 0 THEN CAST(freight_value AS DOUBLE) / CAST(goods_value AS DOUBLE) END AS freight_share
FROM sums
