WITH {{main_category}}
SELECT r.review_id, r.order_id, mc.product_category_name
FROM order_reviews r LEFT JOIN mc ON mc.order_id = r.order_id
