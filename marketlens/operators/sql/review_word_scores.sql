WITH words AS (
  SELECT review_score, unnest(list_distinct(regexp_extract_all(lower(review_comment_message), '[\p{L}\p{M}]+'))) AS word
  FROM order_reviews)
SELECT word, count(*) AS reviews, count(review_score) AS scored, avg(review_score) AS mean_score,
       avg(CASE WHEN review_score IS NOT NULL THEN (review_score = 1)::INT END) AS one_star_share
FROM words GROUP BY word
