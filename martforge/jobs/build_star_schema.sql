-- Row counts of the six warehouse tables.
-- uses: cleaned_tables
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_products', count(*) FROM shop_products
UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'dim_sellers', count(*) FROM dim_sellers
UNION ALL SELECT 'dim_orders', count(*) FROM dim_orders
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
