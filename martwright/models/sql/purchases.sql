SELECT * FROM stg_orders
WHERE status <> 'refunded' AND customer_email <> '' AND order_timestamp IS NOT NULL
