-- uses: fact_flights, dim_airline, dim_airport
WITH flights AS (
    SELECT f.*, coalesce(carrier_type, 'Unknown') AS kind, region, strftime(flight_date, '%Y-%m') AS period
    FROM fact_flights f LEFT JOIN dim_airline USING (airline_key) JOIN dim_airport ON airport_key = origin_airport_key
), grouped AS (
    SELECT coalesce(kind, '(all)') AS carrier_type, coalesce(region, '(all)') AS origin_region,
           coalesce(period, '(all)') AS flight_month, count(*) AS total_flights,
           count(*) FILTER (is_cancelled) AS cancelled_flights, total_flights - cancelled_flights AS completed_flights,
           count(*) FILTER (is_on_time) AS on_time_flights, count(*) FILTER (is_delayed) AS delayed_flights,
           cancelled_flights / total_flights AS cancellation_rate, completed_flights / total_flights AS completion_rate,
           on_time_flights / nullif(completed_flights, 0) AS on_time_rate,
           avg(arr_delay_min) FILTER (NOT is_cancelled) AS avg_arr_delay_min,
           avg(dep_delay_min) FILTER (NOT is_cancelled) AS avg_dep_delay_min,
           sum(COLUMNS('^(carrier|weather|nas|security|late_aircraft)_delay_min$'))::BIGINT
    FROM flights GROUP BY CUBE (kind, region, period) HAVING count(*) > 0
)
SELECT *, carrier_delay_min + weather_delay_min + nas_delay_min + security_delay_min + late_aircraft_delay_min
              AS total_delay_minutes
FROM grouped
