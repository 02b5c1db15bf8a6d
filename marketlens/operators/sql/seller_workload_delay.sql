WITH {{parsed_orders}}, {{parsed_items}},
j AS (
  SELECT i.order_id, i.seller_id, o.purchase, o.carrier, max(i.shipping_limit) AS shipping_limit
  FROM i JOIN o ON o.order_id = i.order_id
  WHERE i.seller_id IS NOT NULL AND o.purchase IS NOT NULL AND o.carrier IS NOT NULL GROUP BY ALL
),
k AS (
  SELECT a.*, (SELECT count(*) FROM j b WHERE b.seller_id = a.seller_id AND b.order_id <> a.order_id
               AND b.purchase < a.purchase AND b.carrier > a.purchase) AS open_orders
  FROM j a
)
SELECT CAST(open_orders AS BIGINT) AS open_orders, count(*) AS jobs, avg(epoch(carrier) - epoch(purchase)) / 86400.0 AS handover_days,
  count(*) FILTER (carrier > shipping_limit) AS late_jobs,
  count(*) FILTER (carrier > shipping_limit) / nullif(count(shipping_limit), 0) AS late_share
FROM k GROUP BY open_orders
