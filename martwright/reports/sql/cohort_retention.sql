WITH dated AS (
    SELECT *, min(month_of(order_timestamp)) OVER (PARTITION BY customer_email) AS cohort_month
    FROM purchases
), sized AS (
    SELECT *, date_diff('month', cohort_month, month_of(order_timestamp)) AS months_since,
           count(DISTINCT customer_email) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM dated
)
SELECT cohort_month, months_since, cohort_size, count(DISTINCT customer_email) AS active_buyers,
       active_buyers / cohort_size AS retention, total(net_amount) AS net_revenue,
       coalesce(sum(sum(exact(net_amount))) OVER (PARTITION BY cohort_month ORDER BY months_since),
                0)::DOUBLE AS cumulative_revenue
FROM sized
GROUP BY cohort_month, months_since, cohort_size
