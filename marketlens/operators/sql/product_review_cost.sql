WITH {{product_reviews}}
SELECT product_id, share_of_one_stars, share_of_five_stars, review_score, cost_of_reviews FROM pr
