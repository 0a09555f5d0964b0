SELECT o.*, v.*, o.order_timestamp::DATE AS order_date, date_day, date_key
FROM stg_orders o
LEFT JOIN dim_date ON date_day = o.order_timestamp::DATE
LEFT JOIN dim_customer v ON v.email = o.customer_email AND (
    v.is_guest OR o.order_timestamp::DATE
        BETWEEN v.tier_valid_from AND coalesce(v.tier_valid_to, DATE 'infinity'))
