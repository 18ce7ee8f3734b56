-- Cleaned review IDs with their sorted positions.
-- uses: cleaned_tables
SELECT row_number() OVER (ORDER BY review_id NULLS FIRST) AS position, review_id FROM reviews_c
