SELECT *, count(*) AS row_count
FROM (
    SELECT 'stg_tier_history', 'tier', tier FROM stg_tier_history
    WHERE tier NOT IN ('Bronze', 'Silver', 'Gold')
    UNION ALL SELECT 'stg_orders', 'status', status FROM stg_orders
    WHERE status NOT IN ('completed', 'shipped', 'delivered', 'refunded')
    UNION ALL SELECT 'stg_web_events', 'event_type', event_type FROM stg_web_events
    WHERE event_type NOT IN
        ('page_view', 'search', 'add_to_cart', 'checkout_start', 'checkout_complete')
) AS found(model, column_name, bad_value)
GROUP BY model, column_name, bad_value
