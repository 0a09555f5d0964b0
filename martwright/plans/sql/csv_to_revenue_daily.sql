-- with raw_customers from loaded_customers
-- with raw_tier_history from loaded_tier_history
-- with raw_orders from loaded_orders
SELECT * FROM agg_revenue_daily
