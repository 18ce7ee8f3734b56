-- NULL and out-of-calendar times per fact time column.
-- uses: cleaned_tables
SELECT 'purchase_timestamp_key' AS time_column, count(*) FILTER (WHERE purchase_timestamp_key IS NULL) AS null_rows,
  count(*) FILTER (WHERE CAST(purchase_timestamp_key AS DATE) < (SELECT min(date_full) FROM dim_date) OR CAST(purchase_timestamp_key AS DATE) > (SELECT max(date_full) FROM dim_date)) AS outside_rows,
  min(purchase_timestamp_key) AS earliest, max(purchase_timestamp_key) AS latest FROM fact_sales
UNION ALL
SELECT 'approved_at_key' AS time_column, count(*) FILTER (WHERE approved_at_key IS NULL) AS null_rows,
  count(*) FILTER (WHERE CAST(approved_at_key AS DATE) < (SELECT min(date_full) FROM dim_date) OR CAST(approved_at_key AS DATE) > (SELECT max(date_full) FROM dim_date)) AS outside_rows,
  min(approved_at_key) AS earliest, max(approved_at_key) AS latest FROM fact_sales
UNION ALL
SELECT 'delivered_carrier_date_key' AS time_column, count(*) FILTER (WHERE delivered_carrier_date_key IS NULL) AS null_rows,
  count(*) FILTER (WHERE CAST(delivered_carrier_date_key AS DATE) < (SELECT min(date_full) FROM dim_date) OR CAST(delivered_carrier_date_key AS DATE) > (SELECT max(date_full) FROM dim_date)) AS outside_rows,
  min(delivered_carrier_date_key) AS earliest, max(delivered_carrier_date_key) AS latest FROM fact_sales
UNION ALL
SELECT 'delivered_customer_date_key' AS time_column, count(*) FILTER (WHERE delivered_customer_date_key IS NULL) AS null_rows,
  count(*) FILTER (WHERE CAST(delivered_customer_date_key AS DATE) < (SELECT min(date_full) FROM dim_date) OR CAST(delivered_customer_date_key AS DATE) > (SELECT max(date_full) FROM dim_date)) AS outside_rows,
  min(delivered_customer_date_key) AS earliest, max(delivered_customer_date_key) AS latest FROM fact_sales
UNION ALL
SELECT 'estimated_delivery_date_key' AS time_column, count(*) FILTER (WHERE estimated_delivery_date_key IS NULL) AS null_rows,
  count(*) FILTER (WHERE CAST(estimated_delivery_date_key AS DATE) < (SELECT min(date_full) FROM dim_date) OR CAST(estimated_delivery_date_key AS DATE) > (SELECT max(date_full) FROM dim_date)) AS outside_rows,
  min(estimated_delivery_date_key) AS earliest, max(estimated_delivery_date_key) AS latest FROM fact_sales
UNION ALL
SELECT 'shipping_limit_date_key' AS time_column, count(*) FILTER (WHERE shipping_limit_date_key IS NULL) AS null_rows,
  count(*) FILTER (WHERE CAST(shipping_limit_date_key AS DATE) < (SELECT min(date_full) FROM dim_date) OR CAST(shipping_limit_date_key AS DATE) > (SELECT max(date_full) FROM dim_date)) AS outside_rows,
  min(shipping_limit_date_key) AS earliest, max(shipping_limit_date_key) AS latest FROM fact_sales
UNION ALL
SELECT 'review_creation_date_key' AS time_column, count(*) FILTER (WHERE review_creation_date_key IS NULL) AS null_rows,
  count(*) FILTER (WHERE CAST(review_creation_date_key AS DATE) < (SELECT min(date_full) FROM dim_date) OR CAST(review_creation_date_key AS DATE) > (SELECT max(date_full) FROM dim_date)) AS outside_rows,
  min(review_creation_date_key) AS earliest, max(review_creation_date_key) AS latest FROM fact_sales
UNION ALL
SELECT 'review_answer_timestamp_key' AS time_column, count(*) FILTER (WHERE review_answer_timestamp_key IS NULL) AS null_rows,
  count(*) FILTER (WHERE CAST(review_answer_timestamp_key AS DATE) < (SELECT min(date_full) FROM dim_date) OR CAST(review_answer_timestamp_key AS DATE) > (SELECT max(date_full) FROM dim_date)) AS outside_rows,
  min(review_answer_timestamp_key) AS earliest, max(review_answer_timestamp_key) AS latest FROM fact_sales
