SELECT seller_id, coalesce(sum(price), 0.0) AS sales FROM order_items WHERE seller_id IS NOT NULL GROUP BY 1
