-- Offending-row counts of the nine audits.
-- uses: cleaned_tables
SELECT 'repeated_order_ids' AS audit, (SELECT count(*) FROM (SELECT order_id FROM orders_s GROUP BY order_id HAVING count(order_id) > 1)) AS offending_rows
UNION ALL SELECT 'repeated_order_customers', (SELECT count(*) FROM (SELECT customer_id FROM orders_s GROUP BY customer_id HAVING count(customer_id) > 1))
UNION ALL SELECT 'repeated_customer_ids', (SELECT count(*) FROM (SELECT customer_id FROM shop_customers GROUP BY customer_id HAVING count(customer_id) > 1))
UNION ALL SELECT 'status_out_of_range', (SELECT count(*) FROM orders_c WHERE order_status_id NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9))
UNION ALL SELECT 'payment_type_out_of_range', (SELECT count(*) FROM payments_c WHERE payment_type_id NOT IN (1, 2, 3, 4, 5))
UNION ALL SELECT 'multi_product_orders', (SELECT count(*) FROM (SELECT replace(order_id, '"', '') AS o FROM shop_order_items GROUP BY o HAVING count(DISTINCT replace(product_id, '"', '')) > 1))
UNION ALL SELECT 'repeated_order_products', (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM items_c GROUP BY order_id, product_id))
UNION ALL SELECT 'unknown_item_products', (SELECT count(*) FROM items_c WHERE product_id NOT IN (SELECT product_id FROM shop_products))
UNION ALL SELECT 'null_review_ids', (SELECT count(*) FROM reviews_c WHERE review_id IS NULL)
