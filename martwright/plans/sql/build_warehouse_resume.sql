-- with stg_tier_history from sound_tier_history
SELECT * REPLACE (
    if(node IN ('stg_customers', 'stg_orders', 'stg_web_events', 'dim_date'), 'kept', status)
    AS status)
FROM build_nodes
