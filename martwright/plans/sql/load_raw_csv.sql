SELECT name AS source_table,
       (SELECT count(DISTINCT l.file_name) FROM csv_export_lines l
        WHERE l.source_table = name) AS file_count,
       count(line_no) - count(reject_reason) AS loaded_rows, count(reject_reason) AS rejected_rows
FROM unnest(['raw_customers', 'raw_tier_history', 'raw_orders', 'raw_web_events']) AS sources(name)
LEFT JOIN csv_verdicts v ON v.source_table = name
GROUP BY name
