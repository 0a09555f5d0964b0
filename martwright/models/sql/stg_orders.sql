SELECT order_id, clean_email(customer_email) AS customer_email,
       read_time(order_timestamp) AS order_timestamp,
       gross_amount, discount_amount, net_amount, channel, status
FROM raw_orders
WHERE status <> 'test'
