SELECT order_id, customer_key, date_key, is_guest, tier, region, net_amount, status FROM wide_fact
