-- Every row of the raw tables and marts, as JSON.
SELECT 'raw_customers' AS table_name, to_json(t) AS content FROM raw_customers t
UNION ALL SELECT 'raw_tier_history', to_json(t) FROM raw_tier_history t
UNION ALL SELECT 'raw_orders', to_json(t) FROM raw_orders t
UNION ALL SELECT 'raw_web_events', to_json(t) FROM raw_web_events t
UNION ALL SELECT 'dim_customer', to_json(t) FROM dim_customer t
UNION ALL SELECT 'fct_orders', to_json(t) FROM fct_orders t
UNION ALL SELECT 'agg_revenue_daily', to_json(t) FROM agg_revenue_daily t
UNION ALL SELECT 'agg_customer_lifetime', to_json(t) FROM agg_customer_lifetime t
