SELECT crm_id, customer_key, tier, DATE '2025-06-30' - tier_valid_from AS days_in_tier,
       count(order_id) AS order_count, total(net_amount) AS net_revenue
FROM dim_customer
LEFT JOIN stg_orders ON customer_email = email AND status <> 'refunded'
    AND order_timestamp::DATE <= DATE '2025-06-30'
WHERE DATE '2025-06-30' BETWEEN tier_valid_from AND coalesce(tier_valid_to, DATE 'infinity')
GROUP BY 1, 2, 3, 4
