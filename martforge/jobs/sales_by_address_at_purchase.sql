-- The as-of join is spelled out: each purchase meets the versions of its buyer's address.
-- uses: cleaned_tables
, bought AS (
  SELECT DISTINCT customer_unique_id AS buyer, order_id, order_purchase_timestamp AS ts, customer_zip_code_prefix AS zip
  FROM orders_c JOIN shop_customers USING (customer_id)),
seen AS (SELECT buyer, ts, min(zip) AS zip FROM bought GROUP BY ALL),
versions AS (
  SELECT buyer, zip, ts AS valid_from, lead(ts) OVER w AS valid_to
  FROM (SELECT *, lag(zip) OVER (PARTITION BY buyer ORDER BY ts) AS before FROM seen)
  WHERE before IS DISTINCT FROM zip WINDOW w AS (PARTITION BY buyer ORDER BY ts)),
placed AS (
  SELECT v.zip, b.order_id, bool_or(v.valid_to IS NOT NULL AND l.zip <> v.zip) AS moved
  FROM (SELECT DISTINCT buyer, order_id, ts FROM bought) b
  JOIN versions v ON v.buyer = b.buyer AND b.ts >= v.valid_from AND (v.valid_to IS NULL OR b.ts < v.valid_to)
  JOIN versions l ON l.buyer = b.buyer AND l.valid_to IS NULL
  GROUP BY ALL),
value AS (SELECT order_id, sum(price * product_counter) AS value FROM items_c GROUP BY order_id)
SELECT zip AS customer_zip_code_prefix, count(*) AS orders, count(*) FILTER (moved) AS moved_orders,
  coalesce(sum(value), 0)::DECIMAL(38, 2) AS goods_value
FROM placed LEFT JOIN value USING (order_id) GROUP BY zip
