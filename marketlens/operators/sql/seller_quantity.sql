SELECT seller_id, CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders, CAST(count(order_id) AS BIGINT) AS quantity,
  CASE WHEN count(DISTINCT order_id) > 0 THEN count(order_id) / count(DISTINCT order_id) END AS quantity_per_order
FROM order_items WHERE seller_id IS NOT NULL GROUP BY 1
