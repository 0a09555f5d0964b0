WITH months AS (
    SELECT month_of(date_day) AS month_start, acquisition_channel,
           total(net_revenue) AS net_revenue, sum(order_count)::BIGINT AS order_count
    FROM agg_revenue_daily
    WHERE date_day IS NOT NULL
    GROUP BY 1, 2
)
SELECT m.*, m.net_revenue / m.order_count AS average_order_value,
       p.net_revenue AS previous_revenue, m.net_revenue / nullif(p.net_revenue, 0) AS revenue_ratio
FROM months m
LEFT JOIN months p ON p.acquisition_channel IS NOT DISTINCT FROM m.acquisition_channel
    AND p.month_start = m.month_start - INTERVAL 1 MONTH
