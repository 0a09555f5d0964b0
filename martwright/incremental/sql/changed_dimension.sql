-- with raw_customers from cdc_apply_customers
-- with raw_tier_history from changed_tier_history
SELECT * FROM dim_customer
