WITH {{parsed_orders}}
SELECT c.customer_unique_id, CAST(count(DISTINCT o.order_id) AS BIGINT) AS n_orders,
  min(o.purchase) AS first_purchase, max(o.purchase) AS last_purchase,
  coalesce(sum(s.spent), 0.0) AS total_spent
FROM customers c JOIN o ON o.customer_id = c.customer_id
LEFT JOIN (SELECT order_id, sum(price) AS spent FROM order_items GROUP BY 1) s ON s.order_id = o.order_id
WHERE c.customer_unique_id IS NOT NULL GROUP BY 1
