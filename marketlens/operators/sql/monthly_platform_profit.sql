WITH {{parsed_orders}},
s AS (SELECT i.order_id, i.seller_id, i.price, o.approved FROM order_items i JOIN o ON o.order_id = i.order_id WHERE i.seller_id IS NOT NULL AND o.approved IS NOT NULL),
a AS (SELECT seller_id, min(approved) AS first, greatest(1, round_even((epoch(max(approved)) - epoch(min(approved))) / 2592000.0, 0)) AS due FROM s GROUP BY seller_id),
r AS (
  SELECT order_id, CASE review_score WHEN 1 THEN 100.0 WHEN 2 THEN 50.0 WHEN 3 THEN 40.0 ELSE 0.0 END AS cost,
    CASE WHEN regexp_full_match(review_answer_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END AS answered
  FROM order_reviews WHERE review_score IS NOT NULL
),
e AS (
  SELECT date_trunc('month', approved) AS month, 0.1 * price AS commission, 0.0 AS fee, 0.0 AS cost FROM s
  UNION ALL SELECT date_trunc('month', first + to_days(CAST(30 * k AS INTEGER))), 0.0, 80.0, 0.0
    FROM (SELECT first, unnest(range(CAST(due AS BIGINT))) AS k FROM a)
  UNION ALL SELECT date_trunc('month', r.answered), 0.0, 0.0, r.cost
    FROM (SELECT DISTINCT order_id, seller_id FROM s) p JOIN r ON r.order_id = p.order_id WHERE r.answered IS NOT NULL
),
m AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM e),
f AS (
  SELECT CAST(m.month AS DATE) AS month, CAST(coalesce(sum(commission), 0) AS DOUBLE) AS commission, CAST(coalesce(sum(fee), 0) AS DOUBLE) AS seller_fees, CAST(coalesce(sum(cost), 0) AS DOUBLE) AS cost_of_reviews
  FROM m LEFT JOIN e ON e.month = m.month GROUP BY ALL
)
SELECT *, commission + seller_fees - cost_of_reviews AS profits FROM f
