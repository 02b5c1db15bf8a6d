WITH {{parsed_orders}}, {{product_reviews}}, {{product_blocks}}
SELECT category,
  (list_sort(list(CAST(product_name_length AS DOUBLE)) FILTER (WHERE product_name_length IS NOT NULL))[(len(list_sort(list(CAST(product_name_length AS DOUBLE)) FILTER (WHERE product_name_length IS NOT NULL))) + 1) // 2] + list_sort(list(CAST(product_name_length AS DOUBLE)) FILTER (WHERE product_name_length IS NOT NULL))[len(list_sort(list(CAST(product_name_length AS DOUBLE)) FILTER (WHERE product_name_length IS NOT NULL))) // 2 + 1]) / 2 AS product_name_length,
  (list_sort(list(CAST(product_description_length AS DOUBLE)) FILTER (WHERE product_description_length IS NOT NULL))[(len(list_sort(list(CAST(product_description_length AS DOUBLE)) FILTER (WHERE product_description_length IS NOT NULL))) + 1) // 2] + list_sort(list(CAST(product_description_length AS DOUBLE)) FILTER (WHERE product_description_length IS NOT NULL))[len(list_sort(list(CAST(product_description_length AS DOUBLE)) FILTER (WHERE product_description_length IS NOT NULL))) // 2 + 1]) / 2 AS product_description_length,
  (list_sort(list(CAST(product_photos_qty AS DOUBLE)) FILTER (WHERE product_photos_qty IS NOT NULL))[(len(list_sort(list(CAST(product_photos_qty AS DOUBLE)) FILTER (WHERE product_photos_qty IS NOT NULL))) + 1) // 2] + list_sort(list(CAST(product_photos_qty AS DOUBLE)) FILTER (WHERE product_photos_qty IS NOT NULL))[len(list_sort(list(CAST(product_photos_qty AS DOUBLE)) FILTER (WHERE product_photos_qty IS NOT NULL))) // 2 + 1]) / 2 AS product_photos_qty,
  (list_sort(list(CAST(product_weight_g AS DOUBLE)) FILTER (WHERE product_weight_g IS NOT NULL))[(len(list_sort(list(CAST(product_weight_g AS DOUBLE)) FILTER (WHERE product_weight_g IS NOT NULL))) + 1) // 2] + list_sort(list(CAST(product_weight_g AS DOUBLE)) FILTER (WHERE product_weight_g IS NOT NULL))[len(list_sort(list(CAST(product_weight_g AS DOUBLE)) FILTER (WHERE product_weight_g IS NOT NULL))) // 2 + 1]) / 2 AS product_weight_g,
  (list_sort(list(CAST(product_length_cm AS DOUBLE)) FILTER (WHERE product_length_cm IS NOT NULL))[(len(list_sort(list(CAST(product_length_cm AS DOUBLE)) FILTER (WHERE product_length_cm IS NOT NULL))) + 1) // 2] + list_sort(list(CAST(product_length_cm AS DOUBLE)) FILTER (WHERE product_length_cm IS NOT NULL))[len(list_sort(list(CAST(product_length_cm AS DOUBLE)) FILTER (WHERE product_length_cm IS NOT NULL))) // 2 + 1]) / 2 AS product_length_cm,
  (list_sort(list(CAST(product_height_cm AS DOUBLE)) FILTER (WHERE product_height_cm IS NOT NULL))[(len(list_sort(list(CAST(product_height_cm AS DOUBLE)) FILTER (WHERE product_height_cm IS NOT NULL))) + 1) // 2] + list_sort(list(CAST(product_height_cm AS DOUBLE)) FILTER (WHERE product_height_cm IS NOT NULL))[len(list_sort(list(CAST(product_height_cm AS DOUBLE)) FILTER (WHERE product_height_cm IS NOT NULL))) // 2 + 1]) / 2 AS product_height_cm,
  (list_sort(list(CAST(product_width_cm AS DOUBLE)) FILTER (WHERE product_width_cm IS NOT NULL))[(len(list_sort(list(CAST(product_width_cm AS DOUBLE)) FILTER (WHERE product_width_cm IS NOT NULL))) + 1) // 2] + list_sort(list(CAST(product_width_cm AS DOUBLE)) FILTER (WHERE product_width_cm IS NOT NULL))[len(list_sort(list(CAST(product_width_cm AS DOUBLE)) FILTER (WHERE product_width_cm IS NOT NULL))) // 2 + 1]) / 2 AS product_width_cm,
  (list_sort(list(CAST(wait_time AS DOUBLE)) FILTER (WHERE wait_time IS NOT NULL))[(len(list_sort(list(CAST(wait_time AS DOUBLE)) FILTER (WHERE wait_time IS NOT NULL))) + 1) // 2] + list_sort(list(CAST(wait_time AS DOUBLE)) FILTER (WHERE wait_time IS NOT NULL))[len(list_sort(list(CAST(wait_time AS DOUBLE)) FILTER (WHERE wait_time IS NOT NULL))) // 2 + 1]) / 2 AS wait_time,
  (list_sort(list(CAST(price AS DOUBLE)) FILTER (WHERE price IS NOT NULL))[(len(list_sort(list(CAST(price AS DOUBLE)) FILTER (WHERE price IS NOT NULL))) + 1) // 2] + list_sort(list(CAST(price AS DOUBLE)) FILTER (WHERE price IS NOT NULL))[len(list_sort(list(CAST(price AS DOUBLE)) FILTER (WHERE price IS NOT NULL))) // 2 + 1]) / 2 AS price,
  (list_sort(list(CAST(share_of_one_stars AS DOUBLE)) FILTER (WHERE share_of_one_stars IS NOT NULL))[(len(list_sort(list(CAST(share_of_one_stars AS DOUBLE)) FILTER (WHERE share_of_one_stars IS NOT NULL))) + 1) // 2] + list_sort(list(CAST(share_of_one_stars AS DOUBLE)) FILTER (WHERE share_of_one_stars IS NOT NULL))[len(list_sort(list(CAST(share_of_one_stars AS DOUBLE)) FILTER (WHERE share_of_one_stars IS NOT NULL))) // 2 + 1]) / 2 AS share_of_one_stars,
  (list_sort(list(CAST(share_of_five_stars AS DOUBLE)) FILTER (WHERE share_of_five_stars IS NOT NULL))[(len(list_sort(list(CAST(share_of_five_stars AS DOUBLE)) FILTER (WHERE share_of_five_stars IS NOT NULL))) + 1) // 2] + list_sort(list(CAST(share_of_five_stars AS DOUBLE)) FILTER (WHERE share_of_five_stars IS NOT NULL))[len(list_sort(list(CAST(share_of_five_stars AS DOUBLE)) FILTER (WHERE share_of_five_stars IS NOT NULL))) // 2 + 1]) / 2 AS share_of_five_stars,
  (list_sort(list(CAST(review_score AS DOUBLE)) FILTER (WHERE review_score IS NOT NULL))[(len(list_sort(list(CAST(review_score AS DOUBLE)) FILTER (WHERE review_score IS NOT NULL))) + 1) // 2] + list_sort(list(CAST(review_score AS DOUBLE)) FILTER (WHERE review_score IS NOT NULL))[len(list_sort(list(CAST(review_score AS DOUBLE)) FILTER (WHERE review_score IS NOT NULL))) // 2 + 1]) / 2 AS review_score,
  (list_sort(list(CAST(cost_of_reviews AS DOUBLE)) FILTER (WHERE cost_of_reviews IS NOT NULL))[(len(list_sort(list(CAST(cost_of_reviews AS DOUBLE)) FILTER (WHERE cost_of_reviews IS NOT NULL))) + 1) // 2] + list_sort(list(CAST(cost_of_reviews AS DOUBLE)) FILTER (WHERE cost_of_reviews IS NOT NULL))[len(list_sort(list(CAST(cost_of_reviews AS DOUBLE)) FILTER (WHERE cost_of_reviews IS NOT NULL))) // 2 + 1]) / 2 AS cost_of_reviews,
  (list_sort(list(CAST(n_orders AS DOUBLE)) FILTER (WHERE n_orders IS NOT NULL))[(len(list_sort(list(CAST(n_orders AS DOUBLE)) FILTER (WHERE n_orders IS NOT NULL))) + 1) // 2] + list_sort(list(CAST(n_orders AS DOUBLE)) FILTER (WHERE n_orders IS NOT NULL))[len(list_sort(list(CAST(n_orders AS DOUBLE)) FILTER (WHERE n_orders IS NOT NULL))) // 2 + 1]) / 2 AS n_orders,
  CAST(sum(quantity) AS BIGINT) AS quantity,
  (list_sort(list(CAST(sales AS DOUBLE)) FILTER (WHERE sales IS NOT NULL))[(len(list_sort(list(CAST(sales AS DOUBLE)) FILTER (WHERE sales IS NOT NULL))) + 1) // 2] + list_sort(list(CAST(sales AS DOUBLE)) FILTER (WHERE sales IS NOT NULL))[len(list_sort(list(CAST(sales AS DOUBLE)) FILTER (WHERE sales IS NOT NULL))) // 2 + 1]) / 2 AS sales,
  (list_sort(list(CAST(revenues AS DOUBLE)) FILTER (WHERE revenues IS NOT NULL))[(len(list_sort(list(CAST(revenues AS DOUBLE)) FILTER (WHERE revenues IS NOT NULL))) + 1) // 2] + list_sort(list(CAST(revenues AS DOUBLE)) FILTER (WHERE revenues IS NOT NULL))[len(list_sort(list(CAST(revenues AS DOUBLE)) FILTER (WHERE revenues IS NOT NULL))) // 2 + 1]) / 2 AS revenues,
  (list_sort(list(CAST(profits AS DOUBLE)) FILTER (WHERE profits IS NOT NULL))[(len(list_sort(list(CAST(profits AS DOUBLE)) FILTER (WHERE profits IS NOT NULL))) + 1) // 2] + list_sort(list(CAST(profits AS DOUBLE)) FILTER (WHERE profits IS NOT NULL))[len(list_sort(list(CAST(profits AS DOUBLE)) FILTER (WHERE profits IS NOT NULL))) // 2 + 1]) / 2 AS profits
FROM pe GROUP BY category
