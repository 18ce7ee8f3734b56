-- Raw labels without a code, with their row counts.
SELECT 'order_status' AS source, order_status AS label, count(*) AS rows
FROM shop_orders WHERE CAST(CASE lower(rtrim(order_status, ' '))
      WHEN 'created' THEN 1 WHEN 'shipped' THEN 2 WHEN 'canceled' THEN 3 WHEN 'approved' THEN 4
      WHEN 'processing' THEN 5 WHEN 'unavailable' THEN 6 WHEN 'delivered' THEN 7
      WHEN 'invoiced' THEN 8 WHEN 'not_defined' THEN 9 END AS INTEGER) IS NULL GROUP BY order_status
UNION ALL
SELECT 'payment_type', payment_type, count(*) FROM shop_payments WHERE CAST(CASE lower(rtrim(payment_type, ' '))
      WHEN 'credit_card' THEN 1 WHEN 'voucher' THEN 2 WHEN 'boleto' THEN 3
      WHEN 'debit_card' THEN 4 WHEN 'not_defined' THEN 5 END AS INTEGER) IS NULL GROUP BY payment_type
