-- The collapsed items.
-- uses: cleaned_tables
SELECT * FROM items_c
