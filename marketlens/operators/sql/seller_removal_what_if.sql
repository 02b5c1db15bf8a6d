WITH {{parsed_orders}}, {{parsed_items}}, {{seller_blocks}},
ranked AS (
  SELECT seller_id, seller_city, seller_state, profits,
    row_number() OVER (ORDER BY profits ASC NULLS FIRST, seller_id ASC NULLS FIRST,
                       seller_city ASC NULLS FIRST, seller_state ASC NULLS FIRST) AS rank
  FROM se
)
SELECT seller_id, seller_city, seller_state, profits, CAST(rank AS BIGINT) AS rank,
  coalesce(sum(profits) OVER (ORDER BY rank ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0.0) AS remaining_profits
FROM ranked
