SELECT event_id, e.customer_email, event_timestamp, order_id, order_timestamp, net_amount
FROM distinct_events e
LEFT JOIN stg_orders o ON o.customer_email = e.customer_email
    AND order_timestamp BETWEEN event_timestamp - INTERVAL 2 MINUTE
                            AND event_timestamp + INTERVAL 10 MINUTE
WHERE buys AND event_timestamp IS NOT NULL
