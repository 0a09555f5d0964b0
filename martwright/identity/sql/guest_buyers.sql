SELECT email, count(*) FILTER (sold) AS order_count, count(*) FILTER (NOT sold) AS refund_count,
       total(revenue) AS net_revenue, min(order_date) FILTER (sold) AS first_order_date,
       max(order_date) FILTER (sold) AS last_order_date
FROM (SELECT *, status <> 'refunded' AS sold, if(sold, net_amount, 0) AS revenue FROM wide_fact)
WHERE is_guest
GROUP BY email
