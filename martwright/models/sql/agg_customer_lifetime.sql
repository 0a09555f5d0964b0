SELECT v.customer_key, v.crm_id, v.is_guest, v.tier AS current_tier, v.region,
       v.acquisition_channel,
       min(order_date) AS first_order_date, max(order_date) AS most_recent_order_date,
       DATE '2026-06-01' - max(order_date) AS days_since_last_order,
       count(order_id) AS lifetime_order_count, total(net_amount) AS lifetime_net_revenue,
       sum(exact(net_amount))::DOUBLE / count(order_id) AS average_order_value
FROM dim_customer v
LEFT JOIN sales ON customer_email = v.email
WHERE v.is_current
GROUP BY ALL
