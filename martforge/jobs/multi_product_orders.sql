-- Orders with several distinct products.
SELECT o AS order_id, count(DISTINCT p) AS distinct_products
FROM (SELECT replace(order_id, '"', '') AS o, replace(product_id, '"', '') AS p FROM shop_order_items)
GROUP BY o HAVING count(DISTINCT p) > 1
