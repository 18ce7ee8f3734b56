-- Per order with several fact rows, how each table multiplies them.
-- uses: cleaned_tables
, side AS (
  SELECT o.order_id, o.order_rows, p.n AS payment_rows, i.n AS item_rows, r.n AS review_rows
  FROM (SELECT order_id, count(*) AS order_rows FROM orders_c WHERE order_id IS NOT NULL GROUP BY order_id) o
  LEFT JOIN (SELECT order_id, count(*) AS n FROM payments_c GROUP BY order_id) p ON o.order_id = p.order_id
  LEFT JOIN (SELECT order_id, count(*) AS n FROM item_matches GROUP BY order_id) i ON o.order_id = i.order_id
  LEFT JOIN (SELECT order_id, count(*) AS n FROM reviews_c GROUP BY order_id) r ON o.order_id = r.order_id
)
SELECT s.order_id, s.order_rows, s.payment_rows, s.item_rows, s.review_rows, f.fact_rows
FROM side s JOIN (SELECT order_key, count(*) AS fact_rows FROM fact_sales GROUP BY order_key HAVING count(*) > 1) f
  ON s.order_id = f.order_key
