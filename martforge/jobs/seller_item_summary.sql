-- Units, rows, orders, goods value and freight per seller.
-- uses: cleaned_tables
SELECT seller_id, sum(product_counter) AS units, count(*) AS item_rows, count(DISTINCT order_id) AS orders,
  CAST(coalesce(sum(price * product_counter), 0) AS DECIMAL(38, 2)) AS goods_value,
  CAST(coalesce(sum(freight_value * product_counter), 0) AS DECIMAL(38, 2)) AS freight_value_total
FROM items_c GROUP BY seller_id
