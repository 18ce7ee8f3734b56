-- Product pairs that share orders, against what chance would give.
-- uses: cleaned_tables
, held AS (SELECT DISTINCT order_id, product_id FROM items_c WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
alone AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
  any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
  count(*) * (SELECT count(DISTINCT order_id) FROM held) / (any_value(x.n) * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN alone x ON x.product_id = a.product_id JOIN alone y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id
