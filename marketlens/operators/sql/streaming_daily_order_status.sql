WITH {{parsed_orders}}
SELECT CAST(purchase AS DATE) AS purchase_date, order_status, CAST(count(*) AS BIGINT) AS orders
FROM o WHERE purchase IS NOT NULL GROUP BY 1, 2
