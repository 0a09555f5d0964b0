SELECT * REPLACE (run_date - most_recent_order_date AS days_since_last_order)
FROM (
    SELECT * FROM lifetime_on_may_16
    UNION ALL SELECT * FROM lifetime_on_june_1
    UNION ALL SELECT * FROM lifetime_on_june_2
)
