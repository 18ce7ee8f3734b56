-- The sales fact.
-- uses: cleaned_tables
SELECT * FROM fact_sales
