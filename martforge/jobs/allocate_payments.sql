-- uses: cleaned_tables
, lines AS (
  SELECT order_id, seller_id, product_id, CAST(sum(coalesce(price, 0) + coalesce(freight_value, 0)) * 100 AS HUGEINT) AS cost
  FROM (SELECT DISTINCT * REPLACE (replace(order_id, '"', '') AS order_id, replace(product_id, '"', '') AS product_id)
        FROM shop_order_items) GROUP BY ALL),
paid AS (
  SELECT order_id, payment_type_id, CAST(sum(coalesce(payment_value, 0)) * 100 AS HUGEINT) AS paid
  FROM (SELECT DISTINCT * FROM payments_c) GROUP BY ALL),
weighed AS (
  SELECT order_id, seller_id, product_id, if(sum(cost) OVER o = 0, 1, cost) AS part,
    if(sum(cost) OVER o = 0, count(*) OVER o, sum(cost) OVER o) AS whole
  FROM lines WINDOW o AS (PARTITION BY order_id)),
shares AS (
  SELECT order_id, payment_type_id, seller_id, product_id, paid, paid * coalesce(part, 1) // coalesce(whole, 1) AS share,
    paid * coalesce(part, 1) % coalesce(whole, 1) AS cut
  FROM paid LEFT JOIN weighed USING (order_id))
SELECT order_id, payment_type_id, seller_id, product_id, CAST((share + if(
    row_number() OVER (PARTITION BY order_id, payment_type_id ORDER BY cut DESC, seller_id NULLS FIRST, product_id NULLS FIRST)
    <= paid - sum(share) OVER (PARTITION BY order_id, payment_type_id), 1, 0)) AS DECIMAL(36,0)) * 0.01 AS paid_amount
FROM shares
