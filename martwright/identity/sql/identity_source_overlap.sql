WITH spellings(origin, spelling) AS (
    SELECT 'crm', email FROM raw_customers
    UNION ALL SELECT 'orders', customer_email FROM raw_orders WHERE status <> 'test'
    UNION ALL SELECT 'web', customer_email FROM raw_web_events
), people AS (
    SELECT bool_or(origin = 'crm') AS in_crm, bool_or(origin = 'orders') AS in_orders,
           bool_or(origin = 'web') AS in_web, count(DISTINCT spelling) AS n
    FROM spellings
    WHERE clean_email(spelling) <> ''
    GROUP BY clean_email(spelling)
)
SELECT in_crm, in_orders, in_web, count(*) AS identity_count, sum(n)::BIGINT AS spelling_count,
       count(*) FILTER (n > 1) AS multi_spelling_count
FROM people
GROUP BY ALL
