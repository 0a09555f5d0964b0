SELECT name AS table_name,
       (SELECT count(*) FROM stored_rows WHERE table_name = name) AS rows_before,
       (SELECT count(*) FROM remaining_rows WHERE table_name = name) AS rows_after,
       (SELECT count(*) FROM stored_rows ANTI JOIN remaining_rows USING (table_name, content)
        WHERE table_name = name) AS affected_rows
FROM unnest(['raw_customers', 'raw_tier_history', 'raw_orders', 'raw_web_events', 'dim_customer',
             'fct_orders', 'agg_revenue_daily', 'agg_customer_lifetime']) AS tables(name)
