WITH rel AS (
  SELECT 'order_items.order_id' AS relation, CAST(i.order_id AS VARCHAR) AS ref,
    i.order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) AS found FROM order_items i
  UNION ALL SELECT 'order_items.product_id', product_id, product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) FROM order_items
  UNION ALL SELECT 'order_items.seller_id', seller_id, seller_id IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL) FROM order_items
  UNION ALL SELECT 'order_reviews.order_id', order_id, order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) FROM order_reviews
  UNION ALL SELECT 'shop_orders.customer_id', customer_id, customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) FROM shop_orders
  UNION ALL SELECT 'products.product_category_name', product_category_name, product_category_name IN
    (SELECT product_category_name FROM product_category_name_translation WHERE product_category_name IS NOT NULL) FROM products
  UNION ALL SELECT 'customers.customer_zip_code_prefix', CAST(customer_zip_code_prefix AS VARCHAR), customer_zip_code_prefix IN
    (SELECT geolocation_zip_code_prefix FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL) FROM customers
  UNION ALL SELECT 'sellers.seller_zip_code_prefix', CAST(seller_zip_code_prefix AS VARCHAR), seller_zip_code_prefix IN
    (SELECT geolocation_zip_code_prefix FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL) FROM sellers
)
SELECT relation, CAST(count(*) AS BIGINT) AS child_rows, CAST(count(*) FILTER (WHERE ref IS NULL) AS BIGINT) AS null_refs,
  CAST(count(*) FILTER (WHERE ref IS NOT NULL AND NOT found) AS BIGINT) AS orphan_rows
FROM rel GROUP BY 1
