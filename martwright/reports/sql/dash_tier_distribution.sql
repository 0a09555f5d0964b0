SELECT is_guest, current_tier, count(*) AS customer_count,
       count(*) FILTER (lifetime_order_count > 0) AS buyer_count,
       sum(lifetime_order_count)::BIGINT AS order_count, total(lifetime_net_revenue) AS net_revenue,
       count(*) / (SELECT count(*) FROM agg_customer_lifetime) AS customer_share
FROM agg_customer_lifetime
GROUP BY is_guest, current_tier
