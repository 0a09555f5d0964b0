SELECT * FROM raw_customers ANTI JOIN erased_ids USING (crm_id)
