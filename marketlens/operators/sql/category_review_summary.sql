WITH {{main_category}}
SELECT mc.product_category_name, CAST(count(*) AS BIGINT) AS reviews, CAST(count(r.review_score) AS BIGINT) AS scored,
  avg(r.review_score) AS mean_score,
  CASE WHEN count(r.review_score) > 0 THEN count(*) FILTER (WHERE r.review_score = 1) / count(r.review_score) END AS one_star_share
FROM order_reviews r JOIN mc ON mc.order_id = r.order_id
GROUP BY 1
