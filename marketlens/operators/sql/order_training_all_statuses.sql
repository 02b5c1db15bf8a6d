WITH {{parsed_orders}}, {{item_totals}}
SELECT w.order_id, wait_time, expected_wait_time, delay_vs_expected, order_status,
  CAST(CASE WHEN r.review_score = 5 THEN 1 ELSE 0 END AS INTEGER) AS dim_is_five_star,
  CAST(CASE WHEN r.review_score = 1 THEN 1 ELSE 0 END AS INTEGER) AS dim_is_one_star,
  r.review_score, number_of_items, number_of_sellers, price, freight_value
FROM w JOIN order_reviews r ON r.order_id = w.order_id JOIN t ON t.order_id = w.order_id
WHERE wait_time IS NOT NULL AND expected_wait_time IS NOT NULL
  AND delay_vs_expected IS NOT NULL AND r.review_score IS NOT NULL
