SELECT *, concat(recency_score, frequency_score, monetary_score) AS rfm_code
FROM (
    SELECT customer_key,
           1 + 5 * (rank() OVER (ORDER BY days_since_last_order DESC) - 1) // count(*) OVER ()
               AS recency_score,
           1 + 5 * (rank() OVER (ORDER BY lifetime_order_count) - 1) // count(*) OVER ()
               AS frequency_score,
           1 + 5 * (rank() OVER (ORDER BY lifetime_net_revenue) - 1) // count(*) OVER ()
               AS monetary_score
    FROM agg_customer_lifetime
    WHERE most_recent_order_date IS NOT NULL
)
