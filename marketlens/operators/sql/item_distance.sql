WITH {{centroids}}
SELECT order_id, order_item_id, seller_id, distance_km FROM dist
