SELECT model, if(model LIKE 'stg%', 'staging', 'marts') AS layer,
       if(model LIKE 'stg%', 'view', 'table') AS materialization, row_count,
       net::DOUBLE AS net_total
FROM (
    SELECT 'stg_orders', count(*), sum(exact(net_amount)) FROM stg_orders
    UNION ALL SELECT 'stg_customers', count(*), NULL FROM stg_customers
    UNION ALL SELECT 'stg_tier_history', count(*), NULL FROM stg_tier_history
    UNION ALL SELECT 'stg_web_events', count(*), NULL FROM stg_web_events
    UNION ALL SELECT 'dim_date', count(*), NULL FROM dim_date
    UNION ALL SELECT 'dim_customer', count(*), NULL FROM dim_customer
    UNION ALL SELECT 'fct_orders', count(*), sum(exact(net_amount)) FROM fct_orders
    UNION ALL SELECT 'agg_revenue_daily', count(*), sum(exact(net_revenue)) FROM agg_revenue_daily
    UNION ALL SELECT 'agg_customer_lifetime', count(*), sum(exact(lifetime_net_revenue))
              FROM agg_customer_lifetime
) AS models(model, row_count, net)
