WITH g AS (
  SELECT payment_type, payment_installments, count(*) AS payments, count(DISTINCT order_id) AS orders,
    coalesce(sum(payment_value), 0.0) AS revenue
  FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1, 2
)
SELECT *, revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share FROM g
