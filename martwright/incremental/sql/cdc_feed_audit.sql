WITH changes AS (
    SELECT change_id, op, changed_at, order_id, count(*) AS copies FROM cdc_orders GROUP BY ALL
), judged AS (
    SELECT *, coalesce(lag(op) OVER (PARTITION BY order_id ORDER BY change_id) <> 'delete',
                       order_id IN (SELECT order_id FROM raw_orders)) AS present
    FROM changes
)
SELECT changed_at::DATE AS change_date, op, count(*) AS change_count,
       sum(copies - 1)::BIGINT AS repeat_count, count(DISTINCT order_id) AS order_count,
       count(*) FILTER (if(op = 'insert', present, NOT present)) AS unexpected_count
FROM judged
GROUP BY 1, 2
