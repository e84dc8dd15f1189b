-- Every distinct raw row, cleaned, with whether both its airports are known and when it was replaced.
WITH cleaned AS (
    SELECT flight_id, flight_date,
           upper(trim(carrier_code, ' ')) AS carrier_code,
           flight_number,
           nullif(trim(tail_number, ' '), '') AS tail_number,
           upper(trim(origin, ' ')) AS origin_airport,
           upper(trim(dest, ' ')) AS dest_airport,
           scheduled_departure_min,
           flight_date::TIMESTAMP + to_minutes(scheduled_departure_min) AS scheduled_departure_ts,
           distance_miles, scheduled_air_time_min,
           nullif(dep_delay_min, -9999) AS dep_delay_min,
           nullif(arr_delay_min, -9999) AS arr_delay_min,
           cancelled::BOOLEAN AS is_cancelled,
           nullif(trim(cancellation_code, ' '), '') AS cancellation_code,
           diverted::BOOLEAN AS is_diverted,
           carrier_delay_min, weather_delay_min, nas_delay_min, security_delay_min, late_aircraft_delay_min,
           loaded_at
    FROM (SELECT DISTINCT * FROM raw_flights)
), known AS (
    SELECT upper(trim(airport_code, ' ')) AS code FROM raw_airports
)
SELECT *,
       CASE cancellation_code WHEN 'A' THEN 'Carrier' WHEN 'B' THEN 'Weather'
            WHEN 'C' THEN 'National Air System' WHEN 'D' THEN 'Security' END AS cancellation_reason,
       arr_delay_min >= 15 AS is_delayed,
       NOT (coalesce(arr_delay_min >= 15, true) OR coalesce(is_cancelled OR is_diverted, false)) AS is_on_time,
       coalesce(CASE WHEN arr_delay_min < 0 THEN 'early' WHEN arr_delay_min < 15 THEN 'on_time'
                     WHEN arr_delay_min < 60 THEN 'minor_delay' WHEN arr_delay_min < 180 THEN 'major_delay'
                     WHEN arr_delay_min >= 180 THEN 'severe_delay' END, 'unknown') AS delay_bucket,
       coalesce(origin_airport IN (FROM known) AND dest_airport IN (FROM known), false) AS is_valid,
       lead(loaded_at) OVER (PARTITION BY flight_id ORDER BY loaded_at) AS replaced_at
FROM cleaned
