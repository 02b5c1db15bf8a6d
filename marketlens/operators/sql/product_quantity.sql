SELECT product_id, CAST(count(DISTINCT order_id) AS BIGINT) AS n_orders, CAST(count(order_id) AS BIGINT) AS quantity
FROM order_items WHERE product_id IS NOT NULL GROUP BY 1
