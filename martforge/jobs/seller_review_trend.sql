-- Per seller and purchase month: reviews on the seller's orders and their mean score.
-- uses: cleaned_tables
, pairs AS (SELECT DISTINCT seller_id, order_id FROM items_c WHERE order_id IS NOT NULL),
months AS (
  SELECT DISTINCT order_id, strftime(order_purchase_timestamp, '%Y-%m') AS month
  FROM orders_c WHERE order_id IS NOT NULL
)
SELECT p.seller_id, m.month, count(*) AS reviews, avg(r.review_score) AS mean_score
FROM pairs p JOIN months m ON p.order_id = m.order_id JOIN reviews_c r ON p.order_id = r.order_id
GROUP BY p.seller_id, m.month
