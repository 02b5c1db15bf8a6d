WITH {{parsed_orders}}, {{parsed_items}}, {{seller_blocks}}
SELECT seller_id, share_of_one_stars, share_of_five_stars, review_score, cost_of_reviews FROM sr
