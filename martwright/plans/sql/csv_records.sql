-- Every non-empty export line, with its fields if its quoting is sound.
WITH lines AS (
    SELECT *, ',' || if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS text
    FROM csv_export_lines
)
SELECT file_name, line_no, source_table,
       if(regexp_full_match(text, '(,("([^"]|"")*"|[^",]*))+'),
          [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
           FOR f IN regexp_extract_all(text, ',("(?:[^"]|"")*"|[^",]*)', 1)],
          NULL) AS fields
FROM lines
WHERE text <> ','
