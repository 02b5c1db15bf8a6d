WITH {{parsed_orders}}, {{parsed_items}}, {{seller_blocks}}
SELECT seller_id, seller_city, seller_state, delay_to_carrier, wait_time, date_first_sale, date_last_sale,
  months_active, share_of_one_stars, share_of_five_stars, review_score, n_orders, quantity,
  quantity_per_order, sales, cost_of_reviews, revenues, profits
FROM se
