SELECT *, failures = 0 AS passed
FROM (
    SELECT 'tier_unique_combination', count(*) FROM dq_tier_duplicates
    UNION ALL SELECT 'tier_accepted_values', count(DISTINCT tier) FROM stg_tier_history
              WHERE tier NOT IN ('Bronze', 'Silver', 'Gold')
    UNION ALL SELECT 'lifetime_key_unique', count(customer_key) FROM (
              SELECT customer_key FROM agg_customer_lifetime GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'lifetime_key_not_null', count(*) FROM agg_customer_lifetime
              WHERE customer_key IS NULL
    UNION ALL SELECT if(model = 'agg_revenue_daily', 'daily', 'lifetime') || '_revenue_matches',
                     (NOT passed)::BIGINT FROM dq_totals_match
) AS tests(test_name, failures)
