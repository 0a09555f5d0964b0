-- with raw_customers from remaining_customers
-- with raw_tier_history from remaining_tier_history
-- with raw_orders from remaining_orders
-- with raw_web_events from remaining_web_events
SELECT * FROM stored_rows
