SELECT o.order_id, c.crm_id, was.customer_key AS old_customer_key,
       now.customer_key AS new_customer_key, was.tier AS old_tier, now.tier AS new_tier
FROM stg_orders o
JOIN stg_customers c ON c.email = o.customer_email
LEFT JOIN wide_fact was ON was.order_id = o.order_id AND was.crm_id = c.crm_id
LEFT JOIN rekeyed_fact now ON now.order_id = o.order_id AND now.crm_id = c.crm_id
WHERE was.customer_key IS DISTINCT FROM now.customer_key
