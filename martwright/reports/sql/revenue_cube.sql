SELECT grouping(month_start) = 1 AS all_months, grouping(region) = 1 AS all_regions,
       grouping(acquisition_channel) = 1 AS all_channels, month_start, region, acquisition_channel,
       count(*) AS order_count, total(net_amount) AS net_revenue,
       count(DISTINCT customer_email) AS buyer_count
FROM (SELECT *, month_of(date_day) AS month_start FROM sales)
GROUP BY CUBE (month_start, region, acquisition_channel)
HAVING count(*) > 0
