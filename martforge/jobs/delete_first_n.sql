-- Deduplicated reviews without the 90 lowest review IDs, then the 1,330 lowest order IDs.
-- uses: cleaned_tables
, first_cut AS (
  SELECT * FROM reviews_d ORDER BY review_id NULLS FIRST LIMIT 90
), rest AS (
  SELECT * FROM reviews_d d WHERE NOT EXISTS (SELECT 1 FROM first_cut f WHERE f.review_id IS NOT DISTINCT FROM d.review_id)
), second_cut AS (
  SELECT * FROM rest ORDER BY order_id NULLS FIRST, review_id NULLS FIRST, review_score NULLS FIRST,
    review_comment_title NULLS FIRST, review_comment_message NULLS FIRST,
    review_creation_date NULLS FIRST, review_answer_timestamp NULLS FIRST LIMIT 1330
)
SELECT * FROM rest r WHERE NOT EXISTS (SELECT 1 FROM second_cut s WHERE s.review_id IS NOT DISTINCT FROM r.review_id)
