WITH {{parsed_orders}}
SELECT CAST(date_trunc('month', purchase) AS DATE) AS month, CAST(count(*) AS BIGINT) AS orders,
  CAST(count(*) FILTER (WHERE order_status = 'delivered') AS BIGINT) AS delivered_orders,
  CAST(count(*) FILTER (WHERE order_status = 'delivered' AND o.delivered > o.estimated) AS BIGINT) AS late_orders,
  coalesce(sum(s.sales), 0.0) AS sales,
  sum(r.score_sum) / nullif(sum(r.scored), 0) AS mean_review_score
FROM o
LEFT JOIN (SELECT order_id, sum(price) AS sales FROM order_items GROUP BY 1) s ON s.order_id = o.order_id
LEFT JOIN (SELECT order_id, sum(review_score) AS score_sum, count(review_score) AS scored FROM order_reviews GROUP BY 1) r
  ON r.order_id = o.order_id
WHERE purchase IS NOT NULL GROUP BY 1
