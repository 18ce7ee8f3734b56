-- Buyers of each first-purchase month who buy again a number of months later.
-- uses: cleaned_tables
, bought AS (
  SELECT DISTINCT customer_unique_id AS person, date_trunc('month', order_purchase_timestamp) AS month
  FROM orders_c JOIN shop_customers USING (customer_id) WHERE customer_unique_id IS NOT NULL),
first_bought AS (SELECT person, min(month) AS cohort FROM bought GROUP BY person)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, month)::INT AS months_since,
  count(*) AS buyers, any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS retention
FROM bought JOIN first_bought USING (person)
JOIN (SELECT cohort, count(*) AS cohort_size FROM first_bought GROUP BY cohort) USING (cohort)
GROUP BY cohort, month
