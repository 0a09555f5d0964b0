WITH present AS (SELECT * FROM dim_customer WHERE is_current),
credited(method, amount) AS (
    SELECT 'surrogate_key', total(net_amount) FROM present JOIN sales USING (customer_key)
    UNION ALL SELECT 'natural_key', total(net_amount) FROM present p
    JOIN sales s ON coalesce(p.crm_id, p.customer_key) = coalesce(s.crm_id, s.customer_key)
    UNION ALL SELECT 'email', total(net_amount) FROM present p
              JOIN sales ON p.email = customer_email
)
SELECT method, amount AS lifetime_total, sold AS fact_total,
       (exact(sold) - exact(amount))::DOUBLE AS gap,
       abs(exact(sold) - exact(amount)) <= 0.01 AS passed
FROM (SELECT *, (SELECT total(net_amount) FROM sales) AS sold FROM credited)
