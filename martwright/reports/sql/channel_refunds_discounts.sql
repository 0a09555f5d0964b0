SELECT month_of(order_timestamp) AS month_start, channel,
       count(*) FILTER (sold = 1) AS sale_count, count(*) FILTER (sold = 0) AS refund_count,
       total(gross) AS gross_sales, total(discount) AS discounts, total(net) AS net_sales,
       total(paid_back) AS refunded_amount,
       total(discount) / nullif(total(gross), 0) AS discount_rate, avg(1 - sold) AS refund_rate
FROM (
    SELECT *, (status <> 'refunded')::INT AS sold, sold * gross_amount AS gross,
           sold * discount_amount AS discount, sold * net_amount AS net,
           (sold - 1) * net_amount AS paid_back
    FROM stg_orders
)
GROUP BY 1, 2
