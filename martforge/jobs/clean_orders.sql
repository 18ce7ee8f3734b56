-- The cleaned orders.
-- uses: cleaned_tables
SELECT * FROM orders_c
