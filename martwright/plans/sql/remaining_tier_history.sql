SELECT * FROM raw_tier_history WHERE strip(crm_id) NOT IN (SELECT crm_id FROM erased_ids)
