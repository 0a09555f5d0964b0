WITH listed(model, column_name, cells) AS (
    SELECT 'stg_customers', 'email', list(email) FROM stg_customers
    UNION ALL SELECT 'stg_orders', 'order_id', list(order_id) FROM stg_orders
    UNION ALL SELECT 'stg_web_events', 'event_id', list(event_id) FROM stg_web_events
    UNION ALL SELECT 'dim_customer', 'customer_key', list(customer_key) FROM dim_customer
    UNION ALL SELECT 'fct_orders', 'order_id', list(order_id) FROM fct_orders
    UNION ALL SELECT 'agg_customer_lifetime', 'customer_key', list(customer_key)
              FROM agg_customer_lifetime
    UNION ALL SELECT 'agg_customer_lifetime', 'crm_id', list(crm_id) FROM agg_customer_lifetime
), counted AS (
    SELECT *, true AS is_row, count(cell) OVER (PARTITION BY model, column_name, cell) AS copies
    FROM (SELECT model, column_name, unnest(cells) AS cell FROM listed)
)
SELECT model, column_name, count(is_row) AS row_count, count(is_row) - count(cell) AS null_count,
       count(DISTINCT cell) FILTER (copies > 1) AS duplicate_values,
       count(*) FILTER (copies > 1) AS duplicate_rows,
       duplicate_values = 0 AS is_unique, null_count = 0 AS is_not_null
FROM listed
LEFT JOIN counted USING (model, column_name)
GROUP BY model, column_name
