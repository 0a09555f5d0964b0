SELECT clean_email(email) AS address
FROM (SELECT crm_id, email FROM raw_customers UNION SELECT crm_id, email FROM cdc_customers)
SEMI JOIN erased_ids USING (crm_id)
WHERE address <> ''
EXCEPT SELECT clean_email(email) FROM remaining_customers
