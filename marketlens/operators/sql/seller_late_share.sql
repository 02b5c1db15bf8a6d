WITH {{parsed_orders}},
pairs AS (
  SELECT DISTINCT i.order_id, i.seller_id, w.wait_time - w.expected_wait_time AS delay
  FROM order_items i JOIN w ON w.order_id = i.order_id
  WHERE i.seller_id IS NOT NULL AND w.order_status = 'delivered' AND w.delay_vs_expected IS NOT NULL
)
SELECT seller_id, CAST(count(*) AS BIGINT) AS delivered_orders,
  CAST(count(*) FILTER (WHERE delay > 0) AS BIGINT) AS late_orders,
  count(*) FILTER (WHERE delay > 0) / count(*) AS late_share
FROM pairs GROUP BY 1
