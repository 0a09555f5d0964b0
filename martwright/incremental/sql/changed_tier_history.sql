SELECT crm_id, tier, valid_from::VARCHAR AS valid_from FROM cdc_apply_tier_history
