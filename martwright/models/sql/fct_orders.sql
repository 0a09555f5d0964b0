SELECT order_id, customer_key, date_key, customer_email, order_timestamp,
       gross_amount, discount_amount, net_amount, channel, status
FROM wide_fact
