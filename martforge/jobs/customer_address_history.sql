-- Runs of equal zips per person in time order.
-- uses: cleaned_tables
, seen AS (
  SELECT customer_unique_id, order_purchase_timestamp AS valid_from, min(customer_zip_code_prefix) AS zip
  FROM orders_c JOIN shop_customers USING (customer_id) WHERE customer_unique_id IS NOT NULL GROUP BY ALL),
runs AS (
  SELECT * FROM seen WINDOW w AS (PARTITION BY customer_unique_id ORDER BY valid_from)
  QUALIFY row_number() OVER w = 1 OR lag(zip) OVER w IS DISTINCT FROM zip)
SELECT customer_unique_id, row_number() OVER w AS version, zip AS customer_zip_code_prefix, valid_from,
  lead(valid_from) OVER w AS valid_to
FROM runs WINDOW w AS (PARTITION BY customer_unique_id ORDER BY valid_from)
