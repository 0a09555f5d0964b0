SELECT order_id, net_amount, count(session_start) OVER (PARTITION BY order_id) AS touch_count,
       anonymous_id, session_start, landing_url
FROM stg_orders o
LEFT JOIN visits v ON v.customer_email = o.customer_email
    AND session_start BETWEEN order_timestamp - INTERVAL 168 HOUR AND order_timestamp
WHERE status <> 'refunded'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY session_start DESC, anonymous_id) = 1
