WITH cols AS (
  SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, order_purchase_timestamp AS v FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'order_approved_at', order_approved_at FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'order_delivered_carrier_date', order_delivered_carrier_date FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'order_delivered_customer_date', order_delivered_customer_date FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'order_estimated_delivery_date', order_estimated_delivery_date FROM shop_orders
  UNION ALL SELECT 'order_items', 'shipping_limit_date', shipping_limit_date FROM order_items
  UNION ALL SELECT 'order_reviews', 'review_creation_date', review_creation_date FROM order_reviews
  UNION ALL SELECT 'order_reviews', 'review_answer_timestamp', review_answer_timestamp FROM order_reviews
)
SELECT table_name, column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE v IS NOT NULL AND NOT coalesce(regexp_full_match(v, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS BIGINT) AS unparsable,
  CAST(count(*) FILTER (WHERE regexp_full_match(v, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL) AS BIGINT) AS parsed
FROM cols GROUP BY 1, 2
