WITH {{parsed_orders}}, {{product_reviews}}, {{product_blocks}}
SELECT category, avg(product_name_length) AS product_name_length,
  avg(product_description_length) AS product_description_length, avg(product_photos_qty) AS product_photos_qty,
  avg(product_weight_g) AS product_weight_g, avg(product_length_cm) AS product_length_cm,
  avg(product_height_cm) AS product_height_cm, avg(product_width_cm) AS product_width_cm,
  avg(wait_time) AS wait_time, avg(price) AS price, avg(share_of_one_stars) AS share_of_one_stars,
  avg(share_of_five_stars) AS share_of_five_stars, avg(review_score) AS review_score,
  avg(cost_of_reviews) AS cost_of_reviews, avg(n_orders) AS n_orders, CAST(sum(quantity) AS BIGINT) AS quantity,
  avg(sales) AS sales, avg(revenues) AS revenues, avg(profits) AS profits
FROM pe GROUP BY category
