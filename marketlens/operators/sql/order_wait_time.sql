WITH {{parsed_orders}}
SELECT order_id, wait_time, expected_wait_time, delay_vs_expected, order_status
FROM w WHERE order_status = 'delivered'
