WITH {{parsed_orders}}, {{product_reviews}}, {{product_blocks}}
SELECT product_id, product_name_length, product_description_length, product_photos_qty, product_weight_g,
  product_length_cm, product_height_cm, product_width_cm, category, wait_time, price,
  share_of_one_stars, share_of_five_stars, review_score, cost_of_reviews, n_orders, quantity, sales,
  revenues, profits
FROM pe
