-- Sales fact rows with calendar attributes of the purchase date.
-- uses: cleaned_tables
SELECT f.order_key, f.product_key, f.sales_amount, d.date_key, d.year, d.quarter, d.month, d.day_name
FROM fact_sales f JOIN dim_date d ON CAST(f.purchase_timestamp_key AS DATE) = d.date_full
