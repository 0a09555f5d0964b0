SELECT d.*, count(order_id) AS order_count, total(net_amount) AS net_revenue
FROM dim_date d
LEFT JOIN sales s ON s.date_key = d.date_key
GROUP BY ALL
