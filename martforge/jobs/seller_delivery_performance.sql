-- Per seller: delivered orders, late hand-overs and late deliveries, mean carrier delay.
-- uses: cleaned_tables
, limits AS (
  SELECT seller_id, order_id, max(shipping_limit_date) AS lim FROM items_c
  WHERE seller_id IS NOT NULL AND order_id IS NOT NULL GROUP BY seller_id, order_id
), delivered AS (
  SELECT DISTINCT order_id, order_delivered_carrier_date, order_delivered_customer_date,
         order_estimated_delivery_date
  FROM orders_c WHERE order_status_id = 7 AND order_delivered_carrier_date IS NOT NULL
), j AS (
  SELECT l.seller_id, d.order_id,
    datediff('day', CAST(l.lim AS DATE), CAST(d.order_delivered_carrier_date AS DATE)) AS delay,
    CAST(d.order_delivered_customer_date AS DATE) > CAST(d.order_estimated_delivery_date AS DATE) AS cust_late
  FROM limits l JOIN delivered d ON l.order_id = d.order_id
)
SELECT seller_id, count(DISTINCT order_id) AS delivered_orders,
  count(DISTINCT CASE WHEN delay > 0 THEN order_id END) AS late_to_carrier,
  count(DISTINCT CASE WHEN cust_late THEN order_id END) AS late_to_customer,
  avg(delay) AS mean_carrier_delay_days
FROM j GROUP BY seller_id
