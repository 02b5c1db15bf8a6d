WITH i AS (
  SELECT order_id, sum(CAST(coalesce(price, 0) AS DECIMAL(18, 6)) + CAST(coalesce(freight_value, 0) AS DECIMAL(18, 6))) AS c
  FROM (SELECT DISTINCT * FROM order_items) WHERE order_id IS NOT NULL GROUP BY 1
),
p AS (
  SELECT order_id, sum(CAST(coalesce(payment_value, 0) AS DECIMAL(18, 6))) AS c
  FROM (SELECT DISTINCT * FROM order_payments) WHERE order_id IS NOT NULL GROUP BY 1
),
b AS (SELECT order_id, round(coalesce(i.c, 0), 2) AS charged, round(coalesce(p.c, 0), 2) AS paid FROM i FULL JOIN p USING (order_id))
SELECT order_id, order_status, CAST(charged AS DOUBLE) AS charged, CAST(paid AS DOUBLE) AS paid,
  CAST(paid - charged AS DOUBLE) AS difference
FROM b LEFT JOIN shop_orders USING (order_id) WHERE paid <> charged
