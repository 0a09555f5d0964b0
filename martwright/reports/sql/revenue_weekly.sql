SELECT year, week_of_year, min(day) AS first_day, count(DISTINCT day) AS day_count,
       count(order_id) AS order_count, total(net_amount) AS net_revenue,
       count(order_id) FILTER (is_weekend) AS weekend_orders, total(on_weekend) AS weekend_revenue
FROM (
    SELECT *, d.date_day AS day, if(is_weekend, net_amount, 0) AS on_weekend
    FROM dim_date d LEFT JOIN sales USING (date_key)
)
GROUP BY year, week_of_year
