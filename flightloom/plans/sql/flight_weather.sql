-- uses: stg_flights
WITH observations AS (
    SELECT DISTINCT ON (weather_date, code) *, upper(trim(airport_code, ' ')) AS code
    FROM raw_weather ORDER BY weather_date, code, loaded_at DESC, airport_code
)
SELECT flight_id, flight_date, origin_airport, code IS NOT NULL AS has_weather,
       coalesce(is_severe, 0) <> 0 AS is_severe, coalesce(precipitation_in, 0) AS precipitation_in
FROM stg_flights LEFT JOIN observations ON weather_date = flight_date AND code = origin_airport
