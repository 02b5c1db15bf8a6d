WITH per_person AS (
  SELECT p.product_id, c.customer_unique_id, count(DISTINCT p.order_id) AS n
  FROM (SELECT DISTINCT product_id, order_id FROM order_items WHERE product_id IS NOT NULL AND order_id IS NOT NULL) p
  JOIN shop_orders o ON o.order_id = p.order_id
  JOIN customers c ON c.customer_id = o.customer_id
  WHERE c.customer_unique_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT product_id, CAST(count(*) AS BIGINT) AS buyers, CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_buyers,
  count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_share
FROM per_person GROUP BY 1
