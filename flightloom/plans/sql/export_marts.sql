-- uses: fact_flights, fact_flight_delays, dim_airport, dim_airline, dim_date
-- uses: route_performance, delay_trends, cancellations, operational_kpis
SELECT 'fact_flights' AS table_name, count(*) AS row_count, 28 AS column_count FROM fact_flights
UNION ALL SELECT 'fact_flight_delays', count(*), 7 FROM fact_flight_delays
UNION ALL SELECT 'dim_airport', count(*), 11 FROM dim_airport
UNION ALL SELECT 'dim_airline', count(*), 7 FROM dim_airline
UNION ALL SELECT 'dim_date', count(*), 11 FROM dim_date
UNION ALL SELECT 'route_performance', count(*), 10 FROM route_performance
UNION ALL SELECT 'delay_trends', count(*), 15 FROM delay_trends
UNION ALL SELECT 'cancellations', count(*), 5 FROM cancellations
UNION ALL SELECT 'operational_kpis', count(*), 11 FROM operational_kpis
