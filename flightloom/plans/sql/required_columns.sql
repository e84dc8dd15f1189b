-- uses: csv_lines
SELECT column_name, count(*) FILTER (has) AS files_having, count(*) FILTER (NOT has) AS files_lacking,
       min(file_path) FILTER (NOT has) AS first_lacking, files_having = 0 AS is_missing
FROM (
    SELECT *, coalesce(list_contains([lower(name) FOR name IN fields], column_name), false) AS has
    FROM (
        SELECT *, unnest(['flightdate', 'reporting_airline', 'flight_number_reporting_airline', 'origin', 'dest',
                          'crsdeptime', 'distance', 'cancelled', 'diverted']) AS column_name
        FROM csv_lines WHERE is_header
    )
) GROUP BY 1
