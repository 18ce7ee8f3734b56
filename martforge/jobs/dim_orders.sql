-- The order dimension.
-- uses: cleaned_tables
SELECT * FROM dim_orders
