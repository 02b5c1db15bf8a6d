SELECT order_id,
  CAST(CASE WHEN review_score = 5 THEN 1 ELSE 0 END AS INTEGER) AS dim_is_five_star,
  CAST(CASE WHEN review_score = 1 THEN 1 ELSE 0 END AS INTEGER) AS dim_is_one_star,
  review_score
FROM order_reviews
