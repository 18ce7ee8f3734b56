-- uses: cleaned_tables
, sales AS (SELECT DISTINCT seller_id, order_id, order_purchase_timestamp AS ts FROM orders_c JOIN items_c USING (order_id)),
marked AS (
  SELECT *, coalesce(ts > lag(ts) OVER w + INTERVAL 30 DAY, true) AS opens FROM (SELECT DISTINCT seller_id, ts FROM sales)
  WINDOW w AS (PARTITION BY seller_id ORDER BY ts)),
periods AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY seller_id ORDER BY ts) AS period FROM marked)
SELECT seller_id, period::INT AS period, min(ts) AS first_sale, max(ts) AS last_sale, count(DISTINCT order_id) AS orders
FROM periods JOIN sales USING (seller_id, ts) GROUP BY ALL
