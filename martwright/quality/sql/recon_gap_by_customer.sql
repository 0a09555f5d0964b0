WITH credited AS (
    SELECT p.crm_id, s.customer_key IS DISTINCT FROM p.customer_key AS missed,
           if(s.customer_key = p.customer_key, net_amount, 0) AS on_current,
           if(s.customer_key <> p.customer_key, net_amount, 0) AS on_older,
           if(s.customer_key IS NULL, net_amount, 0) AS on_none
    FROM dim_customer p
    JOIN sales s ON s.customer_email = p.email AND coalesce(s.crm_id, p.crm_id) = p.crm_id
    WHERE p.is_current AND NOT p.is_guest
)
SELECT crm_id, (SELECT count(*) FROM dim_customer v WHERE v.crm_id = c.crm_id) AS version_count,
       total(on_current) AS current_revenue, total(on_older) AS older_revenue,
       total(on_none) AS orphan_revenue, count(*) FILTER (missed) AS missed_orders
FROM credited c
GROUP BY crm_id
HAVING bool_or(missed)
