WITH {{centroids}},
item AS (
  SELECT it.order_id, it.seller_id, t.product_category_name_english AS category, c.customer_zip_code_prefix AS area
  FROM order_items it JOIN products p ON p.product_id = it.product_id
  JOIN product_category_name_translation t ON t.product_category_name = p.product_category_name
  LEFT JOIN shop_orders o ON o.order_id = it.order_id
  LEFT JOIN customers c ON c.customer_id = o.customer_id
),
km AS (
  SELECT a.zip AS area, s.zip AS place, 2 * 6371 * asin(sqrt(least(1.0, pow(sin(radians(a.lat - s.lat) / 2), 2)
    + cos(radians(s.lat)) * cos(radians(a.lat)) * pow(sin(radians(a.lng - s.lng) / 2), 2)))) AS km
  FROM g a, g s
  WHERE a.zip IN (SELECT area FROM item) AND s.zip IN (SELECT seller_zip_code_prefix FROM sellers)
    AND a.lat + a.lng + s.lat + s.lng IS NOT NULL
),
near AS (
  SELECT b.area, b.category, s.seller_id, min(km.km) AS distance_km
  FROM (SELECT DISTINCT area, category FROM item) b
  JOIN (SELECT DISTINCT category, seller_id FROM item) o ON o.category = b.category
  JOIN sellers s ON s.seller_id = o.seller_id
  JOIN km ON km.area = b.area AND km.place = s.seller_zip_code_prefix
  GROUP BY ALL
),
shipped AS (
  SELECT i.area, i.category, avg(km.km) AS shipped_km
  FROM item i JOIN sellers s ON s.seller_id = i.seller_id
  JOIN km ON km.area = i.area AND km.place = s.seller_zip_code_prefix GROUP BY ALL
)
SELECT n.area AS customer_zip_code_prefix, n.category,
  CAST(row_number() OVER (PARTITION BY n.area, n.category ORDER BY n.distance_km, n.seller_id) AS INT) AS rank,
  n.seller_id, n.distance_km, h.shipped_km
FROM near n LEFT JOIN shipped h ON h.area = n.area AND h.category = n.category
QUALIFY rank <= 3
