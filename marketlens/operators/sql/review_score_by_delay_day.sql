WITH {{parsed_orders}}
SELECT CAST(floor(delay_vs_expected) AS INTEGER) AS delay_days, CAST(count(*) AS BIGINT) AS reviews,
  avg(r.review_score) AS mean_score, avg(CASE WHEN r.review_score = 1 THEN 1.0 ELSE 0.0 END) AS one_star_share
FROM w JOIN order_reviews r ON r.order_id = w.order_id
WHERE w.order_status = 'delivered' AND r.review_score IS NOT NULL AND delay_vs_expected IS NOT NULL
GROUP BY 1
