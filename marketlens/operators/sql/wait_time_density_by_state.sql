WITH {{parsed_orders}},
vals AS (
  SELECT c.customer_state AS g, wait_time AS v
  FROM w JOIN customers c ON c.customer_id = w.customer_id
  WHERE w.order_status = 'delivered' AND wait_time IS NOT NULL AND c.customer_state IS NOT NULL
), {{kde}}
SELECT g AS customer_state, i AS grid_index, x, density FROM kde
