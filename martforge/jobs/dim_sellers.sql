-- The seller dimension.
-- uses: cleaned_tables
SELECT * FROM dim_sellers
