-- uses: stg_flights
SELECT origin_airport, flight_date, hour(scheduled_departure_ts)::INT AS dep_hour,
       count(dep_delay_min) FILTER (NOT is_cancelled) AS scheduled_departures_hour, count(*) AS all_scheduled
FROM stg_flights WHERE scheduled_departure_min IS NOT NULL
GROUP BY 1, 2, 3 HAVING scheduled_departures_hour > 0
