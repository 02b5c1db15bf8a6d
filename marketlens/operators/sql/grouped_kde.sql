WITH {{parsed_orders}}, {{item_totals}},
vals AS (
  SELECT r.review_score AS g, wait_time AS v
  FROM w JOIN order_reviews r ON r.order_id = w.order_id JOIN t ON t.order_id = w.order_id
  WHERE w.order_status = 'delivered' AND wait_time IS NOT NULL AND expected_wait_time IS NOT NULL
    AND delay_vs_expected IS NOT NULL AND r.review_score IS NOT NULL
), {{kde}}
SELECT g AS review_score, i AS grid_index, x, density FROM kde
