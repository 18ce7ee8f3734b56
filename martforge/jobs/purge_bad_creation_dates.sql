-- Raw reviews whose creation date passes the junk tests.
SELECT * FROM shop_reviews
WHERE (regexp_matches(review_creation_date, '\A *\z') OR regexp_matches(review_creation_date, '[xX]')
    OR regexp_matches(review_creation_date, '\A[A-Za-z]') OR regexp_matches(review_creation_date, '\A[" ]')
    OR regexp_matches(review_creation_date, '\A["0]') OR regexp_matches(review_creation_date, '[^0]\z'))
      IS NOT TRUE
