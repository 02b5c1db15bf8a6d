WITH {{parsed_orders}}, {{parsed_items}}, {{seller_blocks}}
SELECT seller_state, CAST(count(*) AS BIGINT) AS sellers, sum(sales) AS sales, sum(cost_of_reviews) AS cost_of_reviews,
  sum(revenues) AS revenues, sum(profits) AS profits
FROM se WHERE seller_state IS NOT NULL GROUP BY 1
