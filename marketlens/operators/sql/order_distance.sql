WITH {{centroids}}
SELECT order_id, avg(distance_km) AS distance_seller_customer FROM dist
WHERE order_id IS NOT NULL GROUP BY order_id
