WITH {{parsed_orders}}, {{parsed_items}}, {{seller_blocks}}
SELECT seller_id, date_first_sale, date_last_sale, months_active FROM sad
