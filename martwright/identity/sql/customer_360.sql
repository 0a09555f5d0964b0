WITH people(email) AS (
    SELECT email FROM stg_customers
    UNION SELECT customer_email FROM stg_orders
    UNION SELECT customer_email FROM stg_web_events
), records AS (
    SELECT email, count(crm_id) AS crm_record_count, min(crm_id) AS crm_id
    FROM people LEFT JOIN stg_customers USING (email)
    GROUP BY email
), bought AS (
    SELECT email, count(order_id) AS order_count, total(net_amount) AS net_revenue,
           max(order_timestamp) AS last_order_at
    FROM people LEFT JOIN stg_orders ON customer_email = email AND status <> 'refunded'
    GROUP BY email
), seen AS (
    SELECT email, count(anonymous_id) AS session_count,
           count(DISTINCT anonymous_id) AS device_count, max(session_end) AS last_seen_at
    FROM people LEFT JOIN visits ON customer_email = email
    GROUP BY email
)
SELECT r.*, p.tier AS current_tier, bought.* EXCLUDE (email), seen.* EXCLUDE (email)
FROM records r
JOIN bought USING (email)
JOIN seen USING (email)
LEFT JOIN tier_scd2 p ON p.crm_id = r.crm_id AND p.is_current
WHERE email <> ''
