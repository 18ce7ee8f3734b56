-- Raw reviews with non-blank review and order IDs.
SELECT * FROM shop_reviews
WHERE review_id IS NOT NULL AND rtrim(review_id, ' ') <> '' AND order_id IS NOT NULL AND rtrim(order_id, ' ') <> ''
