WITH {{parsed_orders}}, {{parsed_items}}, {{seller_blocks}},
c AS (
SELECT CAST(date_trunc('month', date_first_sale) AS DATE) AS cohort_month, CAST(count(*) AS BIGINT) AS sellers,
  (epoch((SELECT max(date_last_sale) FROM sad)) - epoch(max(date_first_sale))) / 86400.0 AS seen,
  CAST(count(*) FILTER (WHERE (epoch(date_last_sale) - epoch(date_first_sale)) / 86400.0 >= 90) AS BIGINT) AS active_after_3m,
  CAST(count(*) FILTER (WHERE (epoch(date_last_sale) - epoch(date_first_sale)) / 86400.0 >= 180) AS BIGINT) AS active_after_6m,
  CAST(count(*) FILTER (WHERE (epoch(date_last_sale) - epoch(date_first_sale)) / 86400.0 >= 360) AS BIGINT) AS active_after_12m
FROM sad GROUP BY 1
)
SELECT cohort_month, sellers, CASE WHEN seen >= 90 THEN active_after_3m END AS active_after_3m,
  CASE WHEN seen >= 180 THEN active_after_6m END AS active_after_6m,
  CASE WHEN seen >= 360 THEN active_after_12m END AS active_after_12m
FROM c
