WITH {{parsed_orders}}, {{item_totals}},
r AS (
  SELECT order_id, review_score, CASE WHEN regexp_full_match(review_answer_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END AS answered
  FROM order_reviews WHERE review_score IS NOT NULL
),
p AS (
  SELECT DISTINCT i.order_id, i.seller_id, w.purchase, w.delivered, w.wait_time
  FROM order_items i JOIN w ON w.order_id = i.order_id WHERE i.seller_id IS NOT NULL AND w.purchase IS NOT NULL
),
h AS (SELECT a.order_id, a.purchase AS t, b.* EXCLUDE (purchase) RENAME (order_id AS earlier) FROM p a JOIN p b ON b.seller_id = a.seller_id AND b.purchase < a.purchase),
h1 AS (SELECT order_id, count(*) AS n, avg(wait_time) FILTER (delivered < t) AS wait FROM h GROUP BY order_id),
h2 AS (SELECT h.order_id, count(*) AS n, avg(r.review_score) AS score FROM h JOIN r ON r.order_id = h.earlier AND r.answered < h.t GROUP BY h.order_id)
SELECT w.order_id, w.expected_wait_time, number_of_items, number_of_sellers, price, freight_value,
  CAST(coalesce(h1.n, 0) AS BIGINT) AS seller_orders, h1.wait AS seller_wait_time,
  CAST(coalesce(h2.n, 0) AS BIGINT) AS seller_reviews, h2.score AS seller_review_score, r.review_score,
  CAST(r.review_score = 1 AS INTEGER) AS dim_is_one_star, CAST(r.review_score = 5 AS INTEGER) AS dim_is_five_star
FROM w JOIN t ON t.order_id = w.order_id JOIN r ON r.order_id = w.order_id
  LEFT JOIN h1 ON h1.order_id = w.order_id LEFT JOIN h2 ON h2.order_id = w.order_id
WHERE w.expected_wait_time IS NOT NULL
