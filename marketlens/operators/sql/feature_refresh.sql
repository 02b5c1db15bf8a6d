WITH {{parsed_orders}}, {{parsed_items}}, {{item_totals}}, {{product_reviews}}, {{product_blocks}}, {{seller_blocks}}, {{main_category}}
SELECT 'order_training_table' AS table_name, CAST(count(*) AS BIGINT) AS rows
FROM w JOIN order_reviews r ON r.order_id = w.order_id JOIN t ON t.order_id = w.order_id
WHERE w.order_status = 'delivered' AND wait_time IS NOT NULL AND expected_wait_time IS NOT NULL
  AND delay_vs_expected IS NOT NULL AND r.review_score IS NOT NULL
UNION ALL SELECT 'product_economics', CAST(count(*) AS BIGINT) FROM pe
UNION ALL SELECT 'seller_economics', CAST(count(*) AS BIGINT) FROM se
UNION ALL SELECT 'review_training_table', CAST(count(*) AS BIGINT) FROM order_reviews
