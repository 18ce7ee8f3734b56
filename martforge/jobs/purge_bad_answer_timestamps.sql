-- Raw reviews whose answer time passes the junk tests.
SELECT * FROM shop_reviews
WHERE (regexp_matches(review_answer_timestamp, '\A *\z') OR regexp_matches(review_answer_timestamp, '\A[A-Za-z]')
    OR regexp_matches(review_answer_timestamp, '\A[" ]') OR regexp_matches(review_answer_timestamp, '\A[",]')
    OR regexp_matches(review_answer_timestamp, '[^0-9]\z')) IS NOT TRUE
