-- The lines of the CSV files with their unquoted fields, which are null for an empty or badly quoted line.
SELECT file_path, line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
       CASE WHEN line_text <> '' AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
       END AS fields
FROM bts_csv_lines WHERE ends_with(file_path, '.csv')
