-- Reviews on orders with a seller's items and their mean score.
-- uses: cleaned_tables
SELECT p.seller_id, count(*) AS reviews, avg(r.review_score) AS mean_score
FROM (SELECT DISTINCT seller_id, order_id FROM items_c) p JOIN reviews_c r ON p.order_id = r.order_id
GROUP BY p.seller_id
