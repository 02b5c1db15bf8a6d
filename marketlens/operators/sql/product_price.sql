SELECT product_id, avg(price) AS price FROM order_items WHERE product_id IS NOT NULL GROUP BY 1
