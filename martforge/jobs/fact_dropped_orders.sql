-- Cleaned orders missing from the fact, with the missing matches.
-- uses: cleaned_tables
, side AS (
  SELECT o.order_id, o.order_rows, p.n AS payment_rows, i.n AS item_rows, r.n AS review_rows
  FROM (SELECT order_id, count(*) AS order_rows FROM orders_c WHERE order_id IS NOT NULL GROUP BY order_id) o
  LEFT JOIN (SELECT order_id, count(*) AS n FROM payments_c GROUP BY order_id) p ON o.order_id = p.order_id
  LEFT JOIN (SELECT order_id, count(*) AS n FROM item_matches GROUP BY order_id) i ON o.order_id = i.order_id
  LEFT JOIN (SELECT order_id, count(*) AS n FROM reviews_c GROUP BY order_id) r ON o.order_id = r.order_id
)
SELECT order_id, payment_rows IS NOT NULL AS has_payment, item_rows IS NOT NULL AS has_item,
       review_rows IS NOT NULL AS has_review
FROM side WHERE order_id NOT IN (SELECT order_key FROM fact_sales WHERE order_key IS NOT NULL)
