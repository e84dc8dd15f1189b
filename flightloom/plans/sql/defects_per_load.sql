WITH known AS (SELECT upper(trim(airport_code, ' ')) FROM raw_airports)
SELECT batch_id, count(*) AS row_count, count(*) - count(carrier_code) AS null_carrier_rows,
       count(*) - count(tail_number) AS null_tail_rows,
       count(*) FILTER (origin NOT IN (FROM known) OR dest NOT IN (FROM known)) AS unknown_airport_rows,
       count(*) FILTER (cancelled NOT IN (0, 1)) AS bad_flag_rows,
       count(*) FILTER (dep_delay_min < -120 OR dep_delay_min > 1800) AS bad_dep_delay_rows,
       greatest(null_carrier_rows, unknown_airport_rows, bad_flag_rows, bad_dep_delay_rows) > 0 AS has_critical
FROM raw_flights GROUP BY 1
