SELECT review_id, CAST(coalesce(length(review_comment_message), 0) AS INTEGER) AS length_review, review_score
FROM order_reviews
