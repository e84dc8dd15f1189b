-- uses: kaggle_flights, flights_by_run, twice_merged_fact
-- Of a flight's reports the greatest wins, so it has a destination if any of them has.
SELECT 1 AS build_no, 'kaggle' AS feed, 'full' AS build_mode, flight_date, count(*) AS flights FROM (
    SELECT DISTINCT flight_date, carrier_code, flight_number, origin, scheduled_departure_min
    FROM kaggle_flights WHERE origin IS NOT NULL AND dest IS NOT NULL
) GROUP BY flight_date
UNION ALL SELECT 2, 'operational', 'full', flight_date, count(*) FROM flights_by_run WHERE run = 2 GROUP BY flight_date
UNION ALL SELECT 3, 'operational', 'incremental', flight_date, count(*) FROM twice_merged_fact GROUP BY flight_date
