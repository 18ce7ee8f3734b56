-- Review date texts parsed strictly.
SELECT review_id, order_id,
  CASE WHEN regexp_matches(review_creation_date, '\A\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z') THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END AS review_creation_ts,
  CASE WHEN regexp_matches(review_answer_timestamp, '\A\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z') THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END AS review_answer_ts
FROM shop_reviews
