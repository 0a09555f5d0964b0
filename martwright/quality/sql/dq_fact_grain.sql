SELECT order_id, customer_email, count(*) AS fact_rows,
       string_agg(crm_id, ',' ORDER BY crm_id) AS crm_ids,
       (sum(exact(net_amount)) - max(exact(net_amount)))::DOUBLE AS excess_net_amount
FROM wide_fact
GROUP BY ALL
HAVING count(*) > 1
