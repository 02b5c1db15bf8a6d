SELECT order_id, CAST(count(DISTINCT seller_id) AS BIGINT) AS number_of_sellers
FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
