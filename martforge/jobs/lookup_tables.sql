-- The two lookups with the number of cleaned rows that carry each code.
-- uses: cleaned_tables
SELECT 'order_status_types' AS lookup, t.id, t.status_type AS label, count(o.order_status_id) AS rows
FROM status_types t LEFT JOIN orders_c o ON o.order_status_id = t.id GROUP BY t.id, t.status_type
UNION ALL
SELECT 'payment_types', t.id, t.payment_type, count(p.payment_type_id)
FROM payment_types t LEFT JOIN payments_c p ON p.payment_type_id = t.id GROUP BY t.id, t.payment_type
