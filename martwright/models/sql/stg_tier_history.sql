SELECT strip(crm_id) AS crm_id, tier, read_date(valid_from) AS valid_from
FROM raw_tier_history
