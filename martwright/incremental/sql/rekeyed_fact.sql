-- with raw_tier_history from changed_tier_history
SELECT * FROM wide_fact
