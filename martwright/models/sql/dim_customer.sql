SELECT md5(crm_id || '-' || valid_from::VARCHAR) AS customer_key, record.*, tier,
       valid_from AS tier_valid_from, valid_to AS tier_valid_to, is_current, false AS is_guest
FROM stg_customers record
JOIN tier_scd2 USING (crm_id)
UNION ALL BY NAME
SELECT DISTINCT md5(customer_email) AS customer_key, customer_email AS email,
       true AS is_current, true AS is_guest
FROM stg_orders
ANTI JOIN stg_customers ON email = customer_email
WHERE customer_email IS NOT NULL
