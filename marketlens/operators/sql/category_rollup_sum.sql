WITH {{parsed_orders}}, {{product_reviews}}, {{product_blocks}}
SELECT category, CAST(sum(product_name_length) AS DOUBLE) AS product_name_length,
  CAST(sum(product_description_length) AS DOUBLE) AS product_description_length, CAST(sum(product_photos_qty) AS DOUBLE) AS product_photos_qty,
  CAST(sum(product_weight_g) AS DOUBLE) AS product_weight_g, CAST(sum(product_length_cm) AS DOUBLE) AS product_length_cm,
  CAST(sum(product_height_cm) AS DOUBLE) AS product_height_cm, CAST(sum(product_width_cm) AS DOUBLE) AS product_width_cm,
  CAST(sum(wait_time) AS DOUBLE) AS wait_time, CAST(sum(price) AS DOUBLE) AS price, CAST(sum(share_of_one_stars) AS DOUBLE) AS share_of_one_stars,
  CAST(sum(share_of_five_stars) AS DOUBLE) AS share_of_five_stars, CAST(sum(review_score) AS DOUBLE) AS review_score,
  CAST(sum(cost_of_reviews) AS DOUBLE) AS cost_of_reviews, CAST(sum(n_orders) AS DOUBLE) AS n_orders, CAST(sum(quantity) AS BIGINT) AS quantity,
  CAST(sum(sales) AS DOUBLE) AS sales, CAST(sum(revenues) AS DOUBLE) AS revenues, CAST(sum(profits) AS DOUBLE) AS profits
FROM pe GROUP BY category
