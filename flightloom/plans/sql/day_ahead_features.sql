-- uses: stg_flights, publications, dim_airline
-- Each scoring morning is joined to the publications that were current then and are recent enough.
WITH schedule AS (
    SELECT *, flight_date - INTERVAL '17 hours 30 minutes' AS scored_at, hour(scheduled_departure_ts)::INT AS dep_hour,
           nullif(count(dep_hour) OVER (PARTITION BY origin_airport, flight_date, dep_hour), 0) AS congestion
    FROM stg_flights WHERE flight_date > DATE '2024-06-30'
), history AS (
    SELECT m.flight_date, p.carrier_code, p.origin_airport, p.dest_airport, (p.dep_delay_min >= 15)::INT AS late
    FROM (SELECT DISTINCT flight_date, scored_at FROM schedule) m JOIN publications p
      ON p.flight_date BETWEEN m.flight_date - 30 AND m.flight_date - 1
    WHERE p.loaded_at < scored_at AND (replaced_at IS NULL OR replaced_at >= scored_at)
      AND is_valid AND NOT p.is_cancelled AND p.dep_delay_min IS NOT NULL
)
SELECT flight_id, scored_at, dep_hour, coalesce(route_rate, 0) AS route_delay_rate_30d,
       coalesce(carrier_rate, 0) AS carrier_delay_rate_30d, congestion AS scheduled_departures_hour,
       coalesce(route_flights, 0) AS route_flights_30d, carrier_type
FROM schedule JOIN dim_airline USING (carrier_code)
LEFT JOIN (
    SELECT flight_date, origin_airport, dest_airport, avg(late) AS route_rate, count(*) AS route_flights
    FROM history GROUP BY ALL
) USING (flight_date, origin_airport, dest_airport)
LEFT JOIN (SELECT flight_date, carrier_code, avg(late) AS carrier_rate FROM history GROUP BY ALL)
  USING (flight_date, carrier_code)
