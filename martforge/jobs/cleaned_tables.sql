-- The cleaned operational tables and the warehouse, as DuckDB common table expressions
-- over the raw tables. Ties in "keep one row" steps are broken by the remaining columns
-- in schema order, ascending with NULLs first, as the Spark jobs do.
WITH
orders_s AS (
  SELECT replace(order_id, '"', '') AS order_id, * EXCLUDE (order_id) FROM shop_orders
),
orders_c AS (
  SELECT order_id, customer_id,
    CAST(CASE lower(rtrim(order_status, ' '))
      WHEN 'created' THEN 1 WHEN 'shipped' THEN 2 WHEN 'canceled' THEN 3 WHEN 'approved' THEN 4
      WHEN 'processing' THEN 5 WHEN 'unavailable' THEN 6 WHEN 'delivered' THEN 7
      WHEN 'invoiced' THEN 8 WHEN 'not_defined' THEN 9 END AS INTEGER) AS order_status_id,
    order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
    order_delivered_customer_date, order_estimated_delivery_date
  FROM orders_s
  WHERE ((lower(rtrim(order_status, ' ')) = 'delivered' AND order_delivered_customer_date IS NULL)
      OR (lower(rtrim(order_status, ' ')) = 'shipped' AND order_delivered_carrier_date IS NULL))
        IS NOT TRUE
),
items_c AS (
  SELECT order_id, seller_id, shipping_limit_date, price, freight_value, product_id,
         count(product_id) AS product_counter
  FROM (SELECT replace(order_id, '"', '') AS order_id, seller_id, shipping_limit_date, price,
               freight_value, replace(product_id, '"', '') AS product_id FROM shop_order_items)
  GROUP BY order_id, seller_id, shipping_limit_date, price, freight_value, product_id
),
payments_c AS (
  SELECT replace(order_id, '"', '') AS order_id, payment_sequential,
    CAST(CASE lower(rtrim(payment_type, ' '))
      WHEN 'credit_card' THEN 1 WHEN 'voucher' THEN 2 WHEN 'boleto' THEN 3
      WHEN 'debit_card' THEN 4 WHEN 'not_defined' THEN 5 END AS INTEGER) AS payment_type_id,
    payment_installments, payment_value
  FROM shop_payments
),
reviews_s AS (
  SELECT review_id, replace(order_id, '"', '') AS order_id, review_score, review_comment_title,
         review_comment_message, review_creation_date, review_answer_timestamp
  FROM shop_reviews
),
reviews_d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY order_id NULLS FIRST,
      review_score NULLS FIRST, review_comment_title NULLS FIRST,
      review_comment_message NULLS FIRST, review_creation_date NULLS FIRST,
      review_answer_timestamp NULLS FIRST) AS rn
    FROM reviews_s) WHERE rn = 1
),
reviews_m AS (
  SELECT * FROM reviews_d
  WHERE review_id IS NOT NULL AND rtrim(review_id, ' ') <> ''
    AND order_id IS NOT NULL AND rtrim(order_id, ' ') <> ''
),
reviews_cd AS (
  SELECT * FROM reviews_m
  WHERE (regexp_matches(review_creation_date, '\A *\z') OR regexp_matches(review_creation_date, '[xX]')
      OR regexp_matches(review_creation_date, '\A[A-Za-z]') OR regexp_matches(review_creation_date, '\A[" ]')
      OR regexp_matches(review_creation_date, '\A["0]') OR regexp_matches(review_creation_date, '[^0]\z'))
        IS NOT TRUE
),
reviews_ad AS (
  SELECT * FROM reviews_cd
  WHERE (regexp_matches(review_answer_timestamp, '\A *\z')
      OR regexp_matches(review_answer_timestamp, '\A[A-Za-z]')
      OR regexp_matches(review_answer_timestamp, '\A[" ]')
      OR regexp_matches(review_answer_timestamp, '\A[",]')
      OR regexp_matches(review_answer_timestamp, '[^0-9]\z')) IS NOT TRUE
),
reviews_c AS (
  SELECT * FROM reviews_ad WHERE (order_id NOT IN (SELECT order_id FROM orders_c)) IS NOT TRUE
),
geo_cust_bf AS (
  SELECT DISTINCT customer_zip_code_prefix AS z, customer_city AS c, customer_state AS s
  FROM shop_customers
  WHERE customer_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM shop_geolocation)
),
geo1 AS (
  SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city,
         geolocation_state FROM shop_geolocation
  UNION ALL SELECT z, NULL, NULL, c, s FROM geo_cust_bf
),
geo_sell_bf AS (
  SELECT DISTINCT seller_zip_code_prefix AS z, seller_city AS c, seller_state AS s
  FROM shop_sellers
  WHERE seller_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geo1)
),
geo2 AS (SELECT * FROM geo1 UNION ALL SELECT z, NULL, NULL, c, s FROM geo_sell_bf),
geo_known AS (
  SELECT DISTINCT geolocation_city FROM geo2
  WHERE geolocation_zip_code_prefix IN (SELECT customer_zip_code_prefix FROM shop_customers)
),
geo_cand AS (
  SELECT z, min(c) AS c FROM (
    SELECT DISTINCT customer_zip_code_prefix AS z, customer_city AS c FROM shop_customers
    WHERE customer_city IS NOT NULL AND customer_zip_code_prefix IS NOT NULL
      AND customer_city NOT IN (SELECT geolocation_city FROM geo_known))
  GROUP BY z
),
geo3 AS (
  SELECT g.geolocation_zip_code_prefix, g.geolocation_lat, g.geolocation_lng,
         coalesce(k.c, g.geolocation_city) AS geolocation_city, g.geolocation_state
  FROM geo2 g LEFT JOIN geo_cand k ON g.geolocation_zip_code_prefix = k.z
),
geo4 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY
      geolocation_lat NULLS FIRST, geolocation_lng NULLS FIRST, geolocation_city NULLS FIRST,
      geolocation_state NULLS FIRST) AS rn FROM geo3) WHERE rn = 1
),
geo_zip_sell AS (
  SELECT seller_zip_code_prefix AS z FROM shop_sellers
  WHERE seller_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geo4)
),
geo_zip_cust AS (
  SELECT DISTINCT customer_zip_code_prefix AS z FROM shop_customers
  WHERE customer_zip_code_prefix NOT IN (
    SELECT geolocation_zip_code_prefix FROM geo4 UNION ALL SELECT z FROM geo_zip_sell)
),
geo_c AS (
  SELECT * FROM geo4
  UNION ALL SELECT z, NULL, NULL, NULL, NULL FROM geo_zip_sell
  UNION ALL SELECT z, NULL, NULL, NULL, NULL FROM geo_zip_cust
),
translation_c AS (
  SELECT product_category_name, product_category_name_english FROM shop_category_translation
  UNION ALL
  SELECT product_category_name, NULL FROM shop_products
  WHERE product_category_name IS NOT NULL
    AND product_category_name NOT IN (SELECT product_category_name FROM shop_category_translation)
),
status_types AS (
  SELECT * FROM (VALUES (1, 'created'), (2, 'shipped'), (3, 'canceled'), (4, 'approved'),
    (5, 'processing'), (6, 'unavailable'), (7, 'delivered'), (8, 'invoiced')) t(id, status_type)
),
payment_types AS (
  SELECT * FROM (VALUES (1, 'credit_card'), (2, 'voucher'), (3, 'boleto'), (4, 'debt_card'),
    (5, 'not_defined')) t(id, payment_type)
),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date_full,
    CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
    CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
    CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, strftime(d, '%A') AS day_name,
    strftime(d, '%B') AS month_name
  FROM (SELECT CAST(g AS DATE) AS d
        FROM generate_series(DATE '2016-01-01', DATE '2018-12-31', INTERVAL 1 DAY) t(g))
),
dim_customers AS (
  SELECT c.customer_id, c.customer_unique_id, g.geolocation_city AS customer_city,
         g.geolocation_state AS customer_state
  FROM shop_customers c JOIN geo_c g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix
),
dim_sellers AS (
  SELECT s.seller_id, g.geolocation_city AS seller_city, g.geolocation_state AS seller_state
  FROM shop_sellers s JOIN geo_c g ON s.seller_zip_code_prefix = g.geolocation_zip_code_prefix
),
dim_orders AS (
  SELECT o.order_id AS order_key, r.review_id AS review_key, st.status_type, pt.payment_type,
         p.payment_sequential, p.payment_installments, r.review_score, r.review_comment_title,
         r.review_comment_message
  FROM orders_c o JOIN payments_c p ON o.order_id = p.order_id
  JOIN payment_types pt ON p.payment_type_id = pt.id
  JOIN reviews_c r ON o.order_id = r.order_id
  JOIN status_types st ON o.order_status_id = st.id
),
item_matches AS (
  SELECT i.* FROM items_c i JOIN shop_sellers s ON s.seller_id = i.seller_id
  JOIN shop_products pr ON pr.product_id = i.product_id
),
fact_sales AS (
  SELECT o.order_id AS order_key, o.customer_id AS customer_key, i.seller_id AS seller_key,
    i.product_id AS product_key, o.order_purchase_timestamp AS purchase_timestamp_key,
    o.order_approved_at AS approved_at_key, o.order_delivered_carrier_date AS delivered_carrier_date_key,
    o.order_delivered_customer_date AS delivered_customer_date_key,
    o.order_estimated_delivery_date AS estimated_delivery_date_key,
    i.shipping_limit_date AS shipping_limit_date_key,
    CASE WHEN regexp_matches(r.review_creation_date, '\A\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z')
      THEN try_strptime(r.review_creation_date, '%Y-%m-%d %H:%M:%S') END AS review_creation_date_key,
    CASE WHEN regexp_matches(r.review_answer_timestamp, '\A\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z')
      THEN try_strptime(r.review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END AS review_answer_timestamp_key,
    i.product_counter AS product_amount, p.payment_value AS sales_amount,
    i.freight_value AS freight_amount
  FROM orders_c o JOIN payments_c p ON o.order_id = p.order_id
  JOIN item_matches i ON o.order_id = i.order_id
  JOIN reviews_c r ON r.order_id = o.order_id
)
