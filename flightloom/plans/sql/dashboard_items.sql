-- uses: stg_flights, operational_kpis, delay_trends, cancellations_by_reason, route_performance, dim_airport
-- The order and keys of the dashboard document's elements.
SELECT 'meta' AS section, 1 AS item_no, max(flight_date)::VARCHAR AS item_key, count(*) AS flights FROM stg_flights
UNION ALL SELECT 'kpis', (row_number() OVER (ORDER BY total_flights DESC, carrier_code))::INT, carrier_code,
       total_flights
FROM operational_kpis
UNION ALL SELECT 'trends', (row_number() OVER (ORDER BY date_day))::INT, date_day::VARCHAR,
       total_flights FROM delay_trends
UNION ALL SELECT 'cancellations', rank_no, cancellation_reason, cancelled_flights FROM cancellations_by_reason
UNION ALL SELECT 'routes', (row_number() OVER (ORDER BY total_flights DESC, route))::INT, route, total_flights
FROM route_performance
UNION ALL SELECT 'airports', (row_number() OVER (ORDER BY airport_code))::INT, airport_code, NULL FROM dim_airport
