-- Cleaned orders and payments with codes outside their ranges.
-- uses: cleaned_tables
SELECT 'orders' AS source, order_id, order_status_id AS code FROM orders_c WHERE order_status_id NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9)
UNION ALL
SELECT 'payments', order_id, payment_type_id FROM payments_c WHERE payment_type_id NOT IN (1, 2, 3, 4, 5)
