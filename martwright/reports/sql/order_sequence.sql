SELECT order_id, customer_email, row_number() OVER history AS order_no,
       order_timestamp::DATE - lag(order_timestamp::DATE) OVER history AS days_since_previous,
       coalesce(sum(exact(net_amount)) OVER history, 0)::DOUBLE AS revenue_to_date
FROM purchases
WINDOW history AS (PARTITION BY customer_email ORDER BY order_timestamp, order_id)
