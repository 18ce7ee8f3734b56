-- One raw review per review ID, the smallest row by the other columns.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY order_id NULLS FIRST,
    review_score NULLS FIRST, review_comment_title NULLS FIRST, review_comment_message NULLS FIRST,
    review_creation_date NULLS FIRST, review_answer_timestamp NULLS FIRST) AS rn
  FROM shop_reviews) WHERE rn = 1
