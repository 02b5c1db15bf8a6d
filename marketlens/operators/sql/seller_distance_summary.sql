WITH place AS (
  SELECT seller_id, seller_zip_code_prefix, seller_state FROM (
    SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY seller_zip_code_prefix NULLS FIRST, seller_state NULLS FIRST) AS n
    FROM sellers WHERE seller_id IS NOT NULL) x WHERE n = 1
),
g AS (
  SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1
),
dist AS (
  SELECT order_id, order_item_id, seller_id,
    2 * 6371 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)) AS distance_km
  FROM (SELECT it.order_id, it.order_item_id, it.seller_id,
      pow(sin(radians(gc.lat - gs.lat) / 2), 2)
      + cos(radians(gs.lat)) * cos(radians(gc.lat)) * pow(sin(radians(gc.lng - gs.lng) / 2), 2) AS a
  FROM order_items it
  LEFT JOIN place s ON s.seller_id = it.seller_id
  LEFT JOIN shop_orders so ON so.order_id = it.order_id
  LEFT JOIN customers c ON c.customer_id = so.customer_id
  LEFT JOIN g gs ON gs.zip = s.seller_zip_code_prefix
  LEFT JOIN g gc ON gc.zip = c.customer_zip_code_prefix) it
)
SELECT seller_id, CAST(count(*) AS BIGINT) AS items, CAST(count(distance_km) AS BIGINT) AS located_items,
  avg(distance_km) AS mean_km, min(distance_km) AS min_km, max(distance_km) AS max_km
FROM dist WHERE seller_id IS NOT NULL GROUP BY 1
