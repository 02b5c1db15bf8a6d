SELECT order_id, coalesce(sum(price), 0.0) AS price, coalesce(sum(freight_value), 0.0) AS freight_value
FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
