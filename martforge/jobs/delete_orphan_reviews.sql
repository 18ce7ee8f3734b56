-- Stripped reviews without those whose order ID is NOT IN the stripped order IDs.
-- uses: cleaned_tables
SELECT * FROM reviews_s WHERE (order_id NOT IN (SELECT order_id FROM orders_s)) IS NOT TRUE
