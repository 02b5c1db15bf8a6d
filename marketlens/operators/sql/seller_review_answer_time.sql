WITH r AS (
  SELECT order_id, (epoch(CASE WHEN regexp_full_match(review_answer_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END) - epoch(CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END)) / 86400.0 AS d
  FROM order_reviews WHERE order_id IS NOT NULL
),
pairs AS (SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL AND order_id IS NOT NULL)
SELECT pairs.seller_id, CAST(count(*) AS BIGINT) AS answered_reviews, avg(d) AS mean_answer_days,
  count(*) FILTER (WHERE d BETWEEN 0.0 AND 1.0) / count(*) AS answered_within_day_share
FROM pairs JOIN r ON r.order_id = pairs.order_id
WHERE d IS NOT NULL GROUP BY 1
