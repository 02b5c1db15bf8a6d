WITH {{parsed_orders}}
SELECT CAST(date_trunc('month', purchase) AS DATE) AS month, customer_state, count(*) AS delivered_orders,
  count(*) FILTER (WHERE delivered > estimated) AS late_orders,
  count(*) FILTER (WHERE delivered > estimated) / nullif(count(*) FILTER (WHERE delivered IS NOT NULL AND estimated IS NOT NULL), 0) AS late_share
FROM w JOIN customers USING (customer_id)
WHERE order_status = 'delivered' AND purchase IS NOT NULL GROUP BY 1, 2
