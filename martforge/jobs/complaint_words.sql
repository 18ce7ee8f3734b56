-- Words of reviews with score 1 or 2, compared with their share of all reviews that have words.
WITH reviews AS (
  SELECT DISTINCT review_id, review_score, review_comment_title AS title, review_comment_message AS message
  FROM shop_reviews WHERE review_score IS NOT NULL),
worded AS (
  SELECT review_score <= 2 AS bad, list_distinct(list_transform(regexp_extract_all(
    coalesce(title, '') || ' ' || coalesce(message, ''), '\p{L}[\p{L}\p{M}]*'), lambda w: lower(w))) AS words FROM reviews),
total AS (SELECT count(*) AS n, count(*) FILTER (bad) AS bad FROM worded WHERE len(words) > 0)
SELECT word, count(*) FILTER (w.bad) AS bad_reviews, count(*) AS reviews,
  count(*) FILTER (w.bad) * any_value(n)::DOUBLE / (count(*) * any_value(total.bad)) AS lift
FROM (SELECT bad, unnest(words) AS word FROM worded) w, total GROUP BY word HAVING bad_reviews > 0
