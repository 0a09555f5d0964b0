SELECT region,
       row_number() OVER (PARTITION BY region ORDER BY lifetime_net_revenue DESC, crm_id)
           AS region_rank,
       crm_id, current_tier, lifetime_net_revenue,
       lifetime_net_revenue / nullif(sum(exact(lifetime_net_revenue)) OVER (PARTITION BY region), 0)
           AS revenue_share
FROM agg_customer_lifetime
WHERE NOT is_guest
QUALIFY region_rank <= 20
