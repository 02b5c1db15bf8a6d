WITH {{main_category}}
SELECT r.review_id, r.order_id, CAST(coalesce(length(r.review_comment_message), 0) AS INTEGER) AS length_review,
  r.review_score, mc.product_category_name
FROM order_reviews r LEFT JOIN mc ON mc.order_id = r.order_id
