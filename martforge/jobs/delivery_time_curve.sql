-- uses: cleaned_tables
, cases AS (
  SELECT DISTINCT order_id, customer_state AS state, order_purchase_timestamp AS bought, order_delivered_customer_date AS arrived
  FROM orders_c JOIN shop_customers USING (customer_id) WHERE coalesce(order_status_id, 0) NOT IN (3, 6)),
lengths AS (
  SELECT state, arrived IS NOT NULL AS done,
    coalesce(arrived::DATE, (SELECT greatest(max(order_purchase_timestamp), max(order_delivered_customer_date))::DATE FROM orders_c)) - bought::DATE AS days
  FROM cases),
risks AS (
  SELECT d.state, d.days, count(*) FILTER (l.days >= d.days) AS at_risk, count(*) FILTER (l.days = d.days AND l.done) AS delivered
  FROM (SELECT DISTINCT state, days FROM lengths WHERE done AND days >= 0) d
  JOIN lengths l ON l.state IS NOT DISTINCT FROM d.state AND l.days >= 0 GROUP BY ALL)
SELECT state AS customer_state, days::INT AS days, at_risk, delivered,
  product(1 - delivered / at_risk) OVER (PARTITION BY state ORDER BY days) AS still_waiting
FROM risks
