WITH {{parsed_orders}}
SELECT c.customer_state, CAST(count(*) AS BIGINT) AS orders, avg(wait_time) AS mean_wait_time,
  avg(delay_vs_expected) AS mean_delay,
  CASE WHEN count(delay_vs_expected) > 0 THEN count(*) FILTER (WHERE delay_vs_expected > 0) / count(delay_vs_expected) END AS late_share
FROM w JOIN customers c ON c.customer_id = w.customer_id
WHERE w.order_status = 'delivered' AND c.customer_state IS NOT NULL
GROUP BY 1
