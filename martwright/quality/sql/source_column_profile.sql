-- Each table gets one row of weight 0, so that the columns of an empty table are listed too.
WITH cells AS (
    SELECT 'raw_customers' AS source_table, *
    FROM (SELECT 1 AS weight, * FROM raw_customers UNION ALL BY NAME SELECT 0 AS weight)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE weight)))
    UNION ALL SELECT 'raw_tier_history', *
    FROM (SELECT 1 AS weight, * FROM raw_tier_history UNION ALL BY NAME SELECT 0 AS weight)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE weight)))
    UNION ALL SELECT 'raw_orders', weight, column_name, cell
    FROM (SELECT 1 AS weight, * FROM raw_orders UNION ALL BY NAME SELECT 0 AS weight)
    UNPIVOT INCLUDE NULLS
        (cell FOR column_name IN (order_id, customer_email, order_timestamp, channel, status))
    UNION ALL SELECT 'raw_web_events', *
    FROM (SELECT 1 AS weight, * FROM raw_web_events UNION ALL BY NAME SELECT 0 AS weight)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE weight)))
), counted AS (
    SELECT *, count(cell) OVER (PARTITION BY source_table, column_name, cell) AS copies FROM cells
)
SELECT source_table, column_name, sum(weight)::BIGINT AS row_count,
       row_count - count(cell) AS null_count,
       count(*) FILTER (strip(cell) = '') AS blank_count,
       count(*) FILTER (strip(cell) NOT IN ('', cell)) AS padded_count,
       count(DISTINCT cell) AS distinct_count, max(copies) AS top_value_count,
       max(length(cell)) AS max_length
FROM counted
GROUP BY source_table, column_name
