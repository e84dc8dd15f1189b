-- uses: flights_by_run, dim_airline
-- The features that each of three runs would build in full, and the last run in which a flight's row was new.
WITH departed AS (
    SELECT *, dep_delay_min >= 15 AS is_late, hour(scheduled_departure_ts)::INT AS dep_hour
    FROM flights_by_run WHERE NOT is_cancelled AND dep_delay_min IS NOT NULL
), counted AS (
    SELECT *, nullif(count(dep_hour) OVER (PARTITION BY run, origin_airport, flight_date, dep_hour), 0) AS congestion,
           coalesce(avg(is_late::INT) OVER route, 0) AS route_rate, count(*) OVER route AS route_flights,
           coalesce(avg(is_late::INT) OVER carrier, 0) AS carrier_rate
    FROM departed
    WINDOW route AS (PARTITION BY run, origin_airport, dest_airport ORDER BY flight_date
                     RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING),
           carrier AS (PARTITION BY run, carrier_code ORDER BY flight_date
                       RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
), built AS (
    SELECT flight_id, flight_date, carrier_code, origin_airport, dest_airport, is_late AS is_delayed_dep, dep_hour,
           (isodow(flight_date) % 7)::INT AS day_of_week, month(flight_date)::INT AS month,
           isodow(flight_date) > 5 AS is_weekend, distance_miles,
           if(distance_miles < 500, 'short', if(distance_miles < 1500, 'medium', 'long')) AS distance_bucket,
           carrier_type, congestion AS scheduled_departures_hour, route_rate AS route_delay_rate_30d,
           route_flights AS route_flights_30d, carrier_rate AS carrier_delay_rate_30d, list(run) AS runs
    FROM counted JOIN dim_airline USING (carrier_code) GROUP BY ALL
)
SELECT * EXCLUDE (runs), if(2 IN runs, if(1 IN runs, 1, 2), 3) AS changed_run FROM built WHERE 3 IN runs
