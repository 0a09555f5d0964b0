SELECT CASE WHEN s.customer_key IS NULL THEN 'unmatched' WHEN s.is_guest THEN 'guest'
            ELSE 'member' END AS customer_kind,
       s.tier AS tier_at_order, present.tier AS current_tier, count(*) AS order_count,
       count(DISTINCT customer_email) AS buyer_count, total(net_amount) AS net_revenue
FROM sales s
LEFT JOIN dim_customer present ON present.crm_id = s.crm_id AND present.is_current
GROUP BY 1, 2, 3
