SELECT * REPLACE (coalesce(customer_key, 'unknown') AS customer_key) FROM fct_orders
