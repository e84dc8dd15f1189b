-- uses: validate_requests, route_lookup, carrier_lookup, congestion_lookup
SELECT DISTINCT request_id, q.dep_hour, coalesce(route_delay_rate_30d, 0) AS route_delay_rate_30d,
       carrier_delay_rate_30d,
       coalesce(scheduled_departures_hour, 5) AS scheduled_departures_hour,
       coalesce(r.distance_miles, 800) AS distance_miles,
       coalesce(route_flights_30d, 0) AS route_flights_30d,
       (isodow(try_cast(flight_date AS DATE)) % 7)::INT AS day_of_week,
       CASE WHEN r.distance_miles < 500 THEN 'short' WHEN r.distance_miles >= 1500 THEN 'long' ELSE 'medium' END
           AS distance_bucket,
       carrier_type, day_of_week IN (0, 6) AS is_weekend
FROM risk_requests q
JOIN validate_requests USING (request_id)
JOIN carrier_lookup c ON c.carrier_code = upper(q.carrier_code)
LEFT JOIN route_lookup r ON r.origin_airport = upper(origin) AND r.dest_airport = upper(dest)
LEFT JOIN congestion_lookup h ON h.origin_airport = upper(origin) AND h.dep_hour = q.dep_hour
WHERE is_valid
