-- Collapsed item product IDs NOT IN the products.
-- uses: cleaned_tables
SELECT product_id FROM items_c WHERE product_id NOT IN (SELECT product_id FROM shop_products)
