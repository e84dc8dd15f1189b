-- uses: stg_flights, route_performance, operational_kpis
SELECT 'positive_distance' AS check_name, flight_id::VARCHAR AS subject, distance_miles AS bad_value
FROM stg_flights WHERE coalesce(distance_miles, 0) <= 0
UNION ALL SELECT 'route_pct_bounds', route, on_time_pct FROM route_performance WHERE abs(on_time_pct - 50) > 50
UNION ALL SELECT 'carrier_pct_bounds', carrier_code, on_time_pct FROM operational_kpis WHERE abs(on_time_pct - 50) > 50
