WITH bought AS (
  SELECT DISTINCT c.customer_unique_id AS person, i.product_id
  FROM order_items i JOIN shop_orders o USING (order_id) JOIN customers c USING (customer_id)
  WHERE i.product_id IS NOT NULL AND c.customer_unique_id IS NOT NULL),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS buyers_both
  FROM bought a JOIN bought b ON a.person = b.person AND a.product_id < b.product_id
  GROUP BY ALL)
SELECT product_a, product_b, a.n AS buyers_a, b.n AS buyers_b, buyers_both,
       buyers_both::DOUBLE * (SELECT count(DISTINCT person) FROM bought) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN buyers a ON a.product_id = product_a JOIN buyers b ON b.product_id = product_b
