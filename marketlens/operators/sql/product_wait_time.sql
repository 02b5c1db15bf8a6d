WITH {{parsed_orders}},
pairs AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL AND order_id IS NOT NULL)
SELECT product_id, avg(wait_time) AS wait_time
FROM pairs JOIN w ON w.order_id = pairs.order_id WHERE w.order_status = 'delivered' GROUP BY 1
