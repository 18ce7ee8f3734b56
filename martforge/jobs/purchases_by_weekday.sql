-- Cleaned orders per weekday of purchase.
-- uses: cleaned_tables
SELECT d.day_of_week, d.day_name, count(*) AS orders
FROM (SELECT DISTINCT order_id, CAST(order_purchase_timestamp AS DATE) AS pd FROM orders_c WHERE order_id IS NOT NULL) p
JOIN dim_date d ON p.pd = d.date_full GROUP BY d.day_of_week, d.day_name
