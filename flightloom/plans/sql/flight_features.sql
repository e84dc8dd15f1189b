-- uses: departures, dim_airline, rolling_route_30d, rolling_carrier_30d
SELECT flight_id, flight_date, carrier_code, origin_airport, dest_airport, is_late AS is_delayed_dep, dep_hour,
       (isodow(flight_date) % 7)::INT AS day_of_week, month(flight_date)::INT AS month,
       isodow(flight_date) > 5 AS is_weekend,
       distance_miles, if(distance_miles < 500, 'short', if(distance_miles < 1500, 'medium', 'long'))
           AS distance_bucket,
       carrier_type, scheduled_departures_hour, route_delay_rate_30d, route_flights_30d, carrier_delay_rate_30d
FROM (
    SELECT *, nullif(count(dep_hour) OVER (PARTITION BY origin_airport, flight_date, dep_hour), 0)
           AS scheduled_departures_hour
    FROM departures
)
JOIN dim_airline USING (carrier_code)
JOIN rolling_route_30d USING (origin_airport, dest_airport, flight_date)
JOIN rolling_carrier_30d USING (carrier_code, flight_date)
