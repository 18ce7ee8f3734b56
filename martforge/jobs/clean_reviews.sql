-- The cleaned reviews.
-- uses: cleaned_tables
SELECT * FROM reviews_c
