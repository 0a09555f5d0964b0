SELECT date_day, acquisition_channel, region, sum(exact(net_amount))::DOUBLE AS net_revenue,
       count(*) AS order_count, count(DISTINCT customer_key) AS customer_count
FROM sales
GROUP BY ALL
