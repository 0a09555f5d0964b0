WITH orders AS (
    SELECT read_time(o.order_timestamp) AS placed_at, o.net_amount AS amount,
           if(coalesce(o.status, 'test') = 'test', o.net_amount, 0) AS dropped,
           if(o.status = 'refunded', o.net_amount, 0) AS refunded,
           exact(o.net_amount) * (n - 1) AS repeated, exact(o.net_amount) * n AS reported
    FROM raw_orders o
    LEFT JOIN (SELECT order_id, count(*) AS n FROM sales GROUP BY 1) USING (order_id)
)
SELECT month_of(placed_at) AS month_start, total(amount) AS raw_total,
       total(dropped) AS dropped_total, total(refunded) AS refund_total,
       total(repeated) AS repeated_total, total(reported) AS reported_total
FROM orders
GROUP BY 1
