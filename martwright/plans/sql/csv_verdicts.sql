SELECT *,
       CASE WHEN len(fields) IS DISTINCT FROM width THEN 'bad_shape'
            WHEN source_table = 'raw_orders' AND len(
                [f FOR f IN fields[4:6] IF NOT regexp_full_match(f, '-?\d+(\.\d+)?')]) > 0
            THEN 'bad_amount' END AS reject_reason
FROM csv_records
JOIN (VALUES ('raw_customers', 6), ('raw_tier_history', 3), ('raw_orders', 8),
             ('raw_web_events', 7)) AS widths(source_table, width) USING (source_table)
WHERE line_no <> 1
