WITH cells AS (
    SELECT header.source_table, unnest(header.fields) AS column_name, unnest(line.fields) AS cell
    FROM csv_records header
    LEFT JOIN csv_records line ON line.file_name = header.file_name AND line.line_no <> 1
        AND len(line.fields) = len(header.fields)
    WHERE header.line_no = 1
), fits AS (
    SELECT source_table, column_name, count(cell) AS value_count,
           [{'name': 'bigint', 'n': count(*) FILTER (regexp_full_match(cell, '-?\d{1,18}'))},
            {'name': 'double', 'n': count(*) FILTER (regexp_full_match(cell, '-?\d+(\.\d+)?'))},
            {'name': 'date', 'n': count(read_date(cell))},
            {'name': 'timestamp', 'n': count(read_time(cell))}] AS tried
    FROM cells
    GROUP BY ALL
)
SELECT source_table, column_name, coalesce(best.name, 'string') AS detected_type, value_count,
       coalesce(value_count - best.n, 0) AS misfit_count
FROM (SELECT *, [t FOR t IN tried IF t.n > 0 AND 10 * t.n >= 9 * value_count][1] AS best FROM fits)
