-- uses: departures
WITH days AS (
    SELECT origin_airport, dest_airport, flight_date, count(*) AS day_flights, count(*) FILTER (is_late) AS day_late
    FROM departures GROUP BY 1, 2, 3
)
SELECT d.*, coalesce(sum(e.day_flights), 0)::BIGINT AS route_flights_30d,
       coalesce(sum(e.day_late), 0)::BIGINT AS route_late_30d,
       route_late_30d / greatest(route_flights_30d, 1) AS route_delay_rate_30d
FROM days d LEFT JOIN days e
  ON e.origin_airport = d.origin_airport AND e.dest_airport = d.dest_airport
      AND d.flight_date - e.flight_date BETWEEN 1 AND 30
GROUP BY 1, 2, 3, 4, 5
