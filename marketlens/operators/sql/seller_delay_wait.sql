WITH {{parsed_orders}}, {{parsed_items}}, {{seller_blocks}}
SELECT seller_id, delay_to_carrier, wait_time FROM sdw
