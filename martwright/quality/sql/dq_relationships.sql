WITH children(relation, cell, has_parent) AS (
    SELECT 'order_customer', customer_key, customer_key IN (SELECT customer_key FROM dim_customer)
    FROM fct_orders
    UNION ALL SELECT 'order_date', date_key::VARCHAR, date_key IN (SELECT date_key FROM dim_date)
    FROM fct_orders
    UNION ALL SELECT 'tier_customer', crm_id, crm_id IN (SELECT crm_id FROM stg_customers)
    FROM stg_tier_history
    UNION ALL SELECT 'customer_tier', crm_id, crm_id IN (SELECT crm_id FROM tier_scd2)
    FROM stg_customers
    UNION ALL SELECT 'event_customer', customer_email,
                     customer_email IN (SELECT email FROM dim_customer)
    FROM stg_web_events
)
SELECT name AS relation, count(c.relation) AS child_rows,
       count(c.relation) - count(cell) AS null_rows,
       count(cell) FILTER (has_parent IS NOT true) AS unmatched_rows,
       count(DISTINCT cell) FILTER (has_parent IS NOT true) AS unmatched_values,
       unmatched_rows = 0 AS passed
FROM unnest(['order_customer', 'order_date', 'tier_customer', 'customer_tier', 'event_customer'])
    AS relations(name)
LEFT JOIN children c ON c.relation = name
GROUP BY name
