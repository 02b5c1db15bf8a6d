WITH a AS (
  SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS distinct_rows,
    (SELECT count(DISTINCT order_id) FROM shop_orders) AS distinct_keys,
    (SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM shop_orders) WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS repeated_keys
  UNION ALL
  SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS distinct_rows,
    (SELECT count(DISTINCT order_id) FROM order_items) AS distinct_keys,
    (SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM order_items) WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS repeated_keys
  UNION ALL
  SELECT 'order_reviews' AS table_name, (SELECT count(*) FROM order_reviews) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS distinct_rows,
    (SELECT count(DISTINCT review_id) FROM order_reviews) AS distinct_keys,
    (SELECT count(*) FROM (SELECT review_id FROM (SELECT DISTINCT * FROM order_reviews) WHERE review_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS repeated_keys
  UNION ALL
  SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS distinct_rows,
    (SELECT count(DISTINCT customer_id) FROM customers) AS distinct_keys,
    (SELECT count(*) FROM (SELECT customer_id FROM (SELECT DISTINCT * FROM customers) WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS repeated_keys
  UNION ALL
  SELECT 'sellers' AS table_name, (SELECT count(*) FROM sellers) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS distinct_rows,
    (SELECT count(DISTINCT seller_id) FROM sellers) AS distinct_keys,
    (SELECT count(*) FROM (SELECT seller_id FROM (SELECT DISTINCT * FROM sellers) WHERE seller_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS repeated_keys
  UNION ALL
  SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS distinct_rows,
    (SELECT count(DISTINCT product_id) FROM products) AS distinct_keys,
    (SELECT count(*) FROM (SELECT product_id FROM (SELECT DISTINCT * FROM products) WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS repeated_keys
  UNION ALL
  SELECT 'product_category_name_translation' AS table_name, (SELECT count(*) FROM product_category_name_translation) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM product_category_name_translation)) AS distinct_rows,
    (SELECT count(DISTINCT product_category_name) FROM product_category_name_translation) AS distinct_keys,
    (SELECT count(*) FROM (SELECT product_category_name FROM (SELECT DISTINCT * FROM product_category_name_translation) WHERE product_category_name IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS repeated_keys
  UNION ALL
  SELECT 'geolocation' AS table_name, (SELECT count(*) FROM geolocation) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS distinct_rows,
    (SELECT count(DISTINCT geolocation_zip_code_prefix) FROM geolocation) AS distinct_keys,
    (SELECT count(*) FROM (SELECT geolocation_zip_code_prefix FROM (SELECT DISTINCT * FROM geolocation) WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)) AS repeated_keys
)
SELECT table_name, CAST(rows AS BIGINT) AS rows, CAST(distinct_rows AS BIGINT) AS distinct_rows,
  CAST(rows - distinct_rows AS BIGINT) AS repeated_rows, CAST(distinct_keys AS BIGINT) AS distinct_keys,
  CAST(repeated_keys AS BIGINT) AS repeated_keys
FROM a
