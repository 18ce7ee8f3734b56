-- Sales fact rows per purchase month.
-- uses: cleaned_tables
SELECT strftime(purchase_timestamp_key, '%Y-%m') AS purchase_month, count(*) AS rows FROM fact_sales GROUP BY 1
