WITH {{parsed_orders}},
pairs AS (
  SELECT DISTINCT t.product_category_name_english AS category, i.order_id
  FROM order_items i JOIN products p ON p.product_id = i.product_id
  JOIN product_category_name_translation t ON t.product_category_name = p.product_category_name
  WHERE i.order_id IS NOT NULL
)
SELECT category, CAST(count(*) AS BIGINT) AS delivered_orders,
  CAST(count(*) FILTER (WHERE w.delay_vs_expected > 0) AS BIGINT) AS late_orders,
  avg(w.delay_vs_expected) AS mean_delay,
  count(*) FILTER (WHERE w.delay_vs_expected > 0) / count(*) AS late_share
FROM pairs JOIN w ON w.order_id = pairs.order_id
WHERE w.order_status = 'delivered' AND w.delay_vs_expected IS NOT NULL
GROUP BY 1
