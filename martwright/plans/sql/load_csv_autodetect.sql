WITH records AS (
    SELECT header.source_table, line.file_name, line.line_no, header.fields AS names, line.fields
    FROM csv_records header
    JOIN csv_records line ON line.file_name = header.file_name AND line.line_no <> 1
    WHERE header.line_no = 1 AND header.fields IS NOT NULL
), cells AS (
    SELECT *, fields[list_position([coalesce(n, '') FOR n IN names],
                                   coalesce(column_name, ''))] AS cell
    FROM detect_csv_schema
    LEFT JOIN records USING (source_table)
), typed AS (
    SELECT *, CASE detected_type
        WHEN 'bigint' THEN if(regexp_full_match(cell, '-?\d{1,18}'),
                              try_cast(cell AS BIGINT)::VARCHAR, NULL)
        WHEN 'double' THEN if(regexp_full_match(cell, '-?\d+(\.\d+)?'),
                              if(try_cast(cell AS DOUBLE) = 0, '0',
                                 try_cast(cell AS DOUBLE)::VARCHAR), NULL)
        WHEN 'date' THEN (read_date(cell))::VARCHAR
        WHEN 'timestamp' THEN (read_time(cell))::VARCHAR
        ELSE cell END AS value
    FROM cells
), judged AS (
    SELECT *, len(fields) IS NOT DISTINCT FROM len(names)
        AND bool_and(cell IS NULL OR value IS NOT NULL)
            OVER (PARTITION BY file_name, line_no) AS loads
    FROM typed
)
SELECT source_table, column_name, detected_type AS stored_type,
       count(line_no) FILTER (loads) AS loaded_rows,
       count(line_no) FILTER (NOT loads) AS rejected_rows,
       count(line_no) FILTER (loads AND value IS NULL) AS null_count,
       count(DISTINCT value) FILTER (loads) AS distinct_count
FROM judged
GROUP BY ALL
