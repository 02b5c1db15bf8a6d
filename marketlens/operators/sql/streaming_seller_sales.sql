SELECT seller_id, CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders, CAST(count(order_id) AS BIGINT) AS quantity,
  coalesce(sum(price), 0.0) AS sales
FROM order_items WHERE seller_id IS NOT NULL GROUP BY 1
