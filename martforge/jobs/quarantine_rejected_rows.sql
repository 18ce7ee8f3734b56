-- uses: cleaned_tables
, o AS (
  SELECT replace(order_id, '"', '') AS order_id, lower(rtrim(order_status, ' ')) AS status,
         order_delivered_customer_date AS delivered, order_delivered_carrier_date AS shipped
  FROM shop_orders
), r AS (
  SELECT *, replace(order_id, '"', '') AS id FROM shop_reviews
)
SELECT 'orders' AS table_name, NULL AS review_id, order_id, 'delete_inconsistent_orders' AS reason FROM o
WHERE (status = 'delivered' AND delivered IS NULL) OR (status = 'shipped' AND shipped IS NULL)
UNION ALL
SELECT 'reviews', review_id, id, 'drop_missing_keys' FROM r
WHERE coalesce(trim(review_id, ' '), '') = '' OR coalesce(trim(id, ' '), '') = ''
UNION ALL
SELECT 'reviews', review_id, id, 'purge_bad_creation_dates' FROM r
WHERE trim(review_creation_date, ' ') = '' OR regexp_matches(review_creation_date, '[xX]|^[A-Za-z" 0]|[^0]$')
UNION ALL
SELECT 'reviews', review_id, id, 'purge_bad_answer_timestamps' FROM r
WHERE trim(review_answer_timestamp, ' ') = '' OR regexp_matches(review_answer_timestamp, '^[A-Za-z" ,]|[^0-9]$')
UNION ALL
SELECT 'reviews', review_id, id, 'delete_orphan_reviews' FROM r
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders_c c WHERE c.order_id = r.id)
