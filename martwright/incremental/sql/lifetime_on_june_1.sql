-- with cdc_orders where changed_at < '2026-06-01'
-- with cdc_customers where changed_at < '2026-06-01'
-- with cdc_tier_history where changed_at < '2026-06-01'
SELECT DATE '2026-06-01' AS run_date, * FROM changed_lifetime
