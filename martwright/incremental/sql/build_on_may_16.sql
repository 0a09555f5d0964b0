-- with cdc_orders where changed_at < '2026-05-16'
-- with cdc_customers where changed_at < '2026-05-16'
-- with cdc_tier_history where changed_at < '2026-05-16'
SELECT * FROM changed_build
