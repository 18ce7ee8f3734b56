-- Units and goods value per category with its English name.
-- uses: cleaned_tables
SELECT p.product_category_name,
  (SELECT min(t.product_category_name_english) FROM shop_category_translation t WHERE t.product_category_name = p.product_category_name) AS english_name,
  sum(i.product_counter) AS units, CAST(sum(i.price * i.product_counter) AS DECIMAL(38, 2)) AS goods_value
FROM items_c i JOIN shop_products p ON i.product_id = p.product_id
GROUP BY p.product_category_name
