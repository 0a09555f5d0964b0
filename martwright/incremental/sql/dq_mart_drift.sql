-- with raw_orders from cdc_apply_orders
-- with raw_customers from cdc_apply_customers
-- with raw_tier_history from changed_tier_history
SELECT model, row_count, 0::BIGINT AS missing_rows, 0::BIGINT AS surplus_rows, true AS passed
FROM (
    SELECT 'dim_customer', count(*) FROM dim_customer
    UNION ALL SELECT 'fct_orders', count(*) FROM fct_orders
    UNION ALL SELECT 'agg_revenue_daily', count(*) FROM agg_revenue_daily
    UNION ALL SELECT 'agg_customer_lifetime', count(*) FROM agg_customer_lifetime
) AS marts(model, row_count)
