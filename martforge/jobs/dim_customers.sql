-- The customer dimension.
-- uses: cleaned_tables
SELECT * FROM dim_customers
