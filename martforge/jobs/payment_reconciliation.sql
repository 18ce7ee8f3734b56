-- Orders whose item and payment totals differ.
WITH items AS (
  SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS item_total,
    count(*) FILTER (price IS NULL) + count(*) FILTER (freight_value IS NULL) AS unknown
  FROM (SELECT DISTINCT * REPLACE (replace(order_id, '"', '') AS order_id, replace(product_id, '"', '') AS product_id)
        FROM shop_order_items) GROUP BY order_id),
payments AS (
  SELECT order_id, sum(coalesce(payment_value, 0)) AS paid_total, count(*) FILTER (payment_value IS NULL) AS unknown
  FROM (SELECT DISTINCT * REPLACE (replace(order_id, '"', '') AS order_id) FROM shop_payments) GROUP BY order_id)
SELECT coalesce(i.order_id, p.order_id) AS order_id, item_total, paid_total,
  coalesce(paid_total, 0) - coalesce(item_total, 0) AS difference,
  coalesce(i.unknown, 0) + coalesce(p.unknown, 0) AS unknown_amounts
FROM items i FULL JOIN payments p ON i.order_id IS NOT DISTINCT FROM p.order_id
WHERE item_total IS DISTINCT FROM paid_total
