WITH {{parsed_orders}},
s AS (SELECT i.order_id, i.seller_id, i.price, o.approved FROM order_items i JOIN o ON o.order_id = i.order_id WHERE i.seller_id IS NOT NULL AND o.approved IS NOT NULL),
r AS (
  SELECT p.seller_id, CASE review_score WHEN 1 THEN 100.0 WHEN 2 THEN 50.0 WHEN 3 THEN 40.0 ELSE 0.0 END AS cost,
    greatest(p.approved, CASE WHEN regexp_full_match(review_answer_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END) AS known,
    review_answer_timestamp
  FROM (SELECT DISTINCT order_id, seller_id, approved FROM s) p JOIN order_reviews v ON v.order_id = p.order_id
  WHERE review_score IS NOT NULL AND regexp_full_match(review_answer_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
d AS (SELECT DISTINCT seller_id, CAST(approved AS DATE) AS day FROM s UNION SELECT seller_id, CAST(known AS DATE) FROM r),
f AS (
  SELECT d.seller_id, d.day, x.n_orders, x.sales, y.cost,
    0.1 * x.sales + 80.0 * greatest(1, round_even((epoch(x.last) - epoch(x.first)) / 2592000.0, 0)) AS revenues
  FROM d,
    LATERAL (SELECT count(DISTINCT order_id) AS n_orders, coalesce(CAST(sum(CAST(price AS DECIMAL(28,10))) AS DOUBLE), 0.0) AS sales, min(approved) AS first, max(approved) AS last
             FROM s WHERE s.seller_id = d.seller_id AND CAST(s.approved AS DATE) <= d.day) x,
    LATERAL (SELECT CAST(coalesce(sum(cost), 0) AS DOUBLE) AS cost FROM r WHERE r.seller_id = d.seller_id AND CAST(r.known AS DATE) <= d.day) y
),
g AS (SELECT *, lag((n_orders, sales, cost, revenues)) OVER (PARTITION BY seller_id ORDER BY day) AS before FROM f)
SELECT seller_id, day AS valid_from, CAST(lead(day) OVER (PARTITION BY seller_id ORDER BY day) - 1 AS DATE) AS valid_to,
  n_orders, sales, cost AS cost_of_reviews, revenues, revenues - cost AS profits
FROM g WHERE before IS NULL OR before <> (n_orders, sales, cost, revenues)
