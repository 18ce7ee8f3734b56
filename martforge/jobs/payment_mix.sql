-- Payments, orders, value and instalments per payment type.
-- uses: cleaned_tables
SELECT c.payment_type_id, t.payment_type, c.payments, c.orders, c.total_value, c.mean_installments FROM (
  SELECT payment_type_id, count(*) AS payments, count(DISTINCT order_id) AS orders,
    CAST(coalesce(sum(payment_value), 0) AS DECIMAL(22, 2)) AS total_value,
    avg(payment_installments) AS mean_installments
  FROM payments_c GROUP BY payment_type_id) c LEFT JOIN payment_types t ON c.payment_type_id = t.id
