-- uses: flight_features
WITH ages AS (
    SELECT *, (epoch_us(TIMESTAMP '2025-02-03 12:00:00') - epoch_us(newest)) / 3.6e9 AS age_hours FROM (
        SELECT 'raw_flights' AS table_name, max(loaded_at) AS newest FROM raw_flights
        UNION ALL SELECT 'raw_airports', max(loaded_at) FROM raw_airports
        UNION ALL SELECT 'raw_carriers', max(loaded_at) FROM raw_carriers
        UNION ALL SELECT 'flight_features', max(flight_date)::TIMESTAMP FROM flight_features
    )
)
SELECT *, CASE WHEN table_name = 'flight_features' THEN if(age_hours <= 24, 'pass', 'warn')
               WHEN age_hours <= 36 THEN 'pass' WHEN age_hours <= 72 THEN 'warn' ELSE 'error' END AS status
FROM ages
