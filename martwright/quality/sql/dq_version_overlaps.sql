SELECT a.email, a.crm_id AS crm_id_a, a.customer_key AS customer_key_a,
       b.crm_id AS crm_id_b, b.customer_key AS customer_key_b,
       greatest(a.tier_valid_from, b.tier_valid_from) AS overlap_from,
       least(a.tier_valid_to, b.tier_valid_to) AS overlap_to
FROM dim_customer a
JOIN dim_customer b ON a.email = b.email AND a.crm_id < b.crm_id
WHERE overlap_to IS NULL OR overlap_from <= overlap_to
