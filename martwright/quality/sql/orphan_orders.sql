SELECT month_start, cause, count(*) AS order_count,
       count(*) FILTER (status = 'refunded') AS refund_count,
       count(DISTINCT customer_email) AS email_count, total(sold) AS net_revenue
FROM (
    SELECT *, month_of(order_timestamp) AS month_start,
           if(status = 'refunded', 0, net_amount) AS sold,
           CASE WHEN customer_email IS NULL THEN 'no_email'
                WHEN NOT EXISTS (SELECT 1 FROM dim_customer v WHERE v.email = customer_email)
                    THEN 'no_tier_history'
                WHEN order_timestamp IS NULL THEN 'no_timestamp'
                ELSE 'before_first_tier' END AS cause
    FROM wide_fact
    WHERE customer_key IS NULL
)
GROUP BY month_start, cause
