-- Translation rows appended for unknown product categories.
SELECT product_category_name, CAST(NULL AS VARCHAR) AS product_category_name_english FROM shop_products
WHERE product_category_name IS NOT NULL
  AND product_category_name NOT IN (SELECT product_category_name FROM shop_category_translation)
