WITH versions AS (
    SELECT *, if(NOT is_guest AND tier_valid_from = min(tier_valid_from) OVER (PARTITION BY crm_id),
                 least(tier_valid_from, (SELECT min(order_timestamp)::DATE FROM stg_orders
                                         WHERE customer_email = email)),
                 tier_valid_from) AS moved_from
    FROM dim_customer
)
SELECT order_id, crm_id, customer_key, is_guest, tier, moved_from AS tier_valid_from, net_amount,
       coalesce(order_timestamp::DATE < v.tier_valid_from, false) AS is_repaired
FROM stg_orders
LEFT JOIN versions v ON email = customer_email AND (
    is_guest
    OR order_timestamp::DATE BETWEEN moved_from AND coalesce(tier_valid_to, DATE 'infinity'))
