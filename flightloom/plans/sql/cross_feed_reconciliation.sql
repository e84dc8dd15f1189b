-- uses: bts_flights, kaggle_flights
WITH tidy AS (
    SELECT feed, flight_date, nullif(upper(trim(carrier_code, ' ')), '') AS carrier, flight_number,
           nullif(upper(trim(origin, ' ')), '') AS airport,
           [nullif(arr_delay_min, -9999)::VARCHAR, cancelled::VARCHAR, nullif(dep_delay_min, -9999)::VARCHAR,
            nullif(upper(trim(dest, ' ')), ''), (distance_miles + 0)::VARCHAR, diverted::VARCHAR,
            scheduled_departure_min::VARCHAR] AS compared
    FROM (SELECT 'bts' AS feed, * FROM bts_flights UNION ALL SELECT 'kaggle', * FROM kaggle_flights)
), sides AS (
    SELECT flight_date, carrier AS carrier_code, flight_number, airport AS origin,
           count(*) FILTER (feed = 'bts') AS bts_rows, count(*) FILTER (feed = 'kaggle') AS kaggle_rows,
           list(DISTINCT compared) FILTER (feed = 'bts') AS b, list(DISTINCT compared) FILTER (feed = 'kaggle') AS k
    FROM tidy WHERE carrier IS NOT NULL AND flight_number IS NOT NULL AND airport IS NOT NULL GROUP BY 1, 2, 3, 4
), named AS (
    SELECT *, [
        ['arr_delay_min', 'cancelled', 'dep_delay_min', 'dest', 'distance_miles', 'diverted',
         'scheduled_departure_min'][n]
        FOR n IN range(1, 8) IF b[1][n] IS DISTINCT FROM k[1][n]
    ] AS differing
    FROM sides
)
SELECT * EXCLUDE (b, k, differing),
       CASE WHEN kaggle_rows = 0 THEN 'bts_only' WHEN bts_rows = 0 THEN 'kaggle_only'
            WHEN len(b) + len(k) > 2 THEN 'ambiguous' WHEN len(differing) > 0 THEN 'differ' ELSE 'agree' END AS status,
       if(status = 'differ', array_to_string(differing, ','), '') AS differing_columns
FROM named
