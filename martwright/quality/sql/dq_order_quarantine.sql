SELECT *
FROM (
    SELECT order_id, unnest([
        if(coalesce(customer_email, '') = '', 'missing_email', NULL),
        if(order_timestamp IS NULL, 'bad_timestamp', NULL),
        if(order_timestamp::DATE NOT BETWEEN '2024-01-01' AND '2026-12-30',
           'outside_calendar', NULL),
        if(gross_amount + discount_amount + net_amount IS NULL, 'missing_amount', NULL),
        if(status <> 'refunded'
           AND exact(gross_amount) - exact(discount_amount) <> exact(net_amount),
           'net_mismatch', NULL),
        if(if(status = 'refunded', net_amount > 0, net_amount < 0), 'wrong_sign', NULL)
    ]) AS reason, net_amount
    FROM stg_orders
)
WHERE reason IS NOT NULL
