-- uses: export_marts, stg_flights
SELECT table_name, row_count, (SELECT count(*) FROM stg_flights) AS flights,
       (SELECT min(flight_date) FROM stg_flights) AS first_date, (SELECT max(flight_date) FROM stg_flights) AS last_date
FROM export_marts WHERE table_name NOT IN ('fact_flights', 'fact_flight_delays', 'dim_date')
