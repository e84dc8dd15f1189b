-- uses: fact_flights, flight_weather, dim_airport
SELECT region AS origin_region,
       CASE WHEN is_severe THEN 'severe' WHEN has_weather THEN 'normal' ELSE 'unobserved' END AS weather_class,
       count(*) AS flights, count(*) FILTER (is_cancelled) AS cancelled_flights,
       count(*) FILTER (is_cancelled AND cancellation_reason = 'Weather') AS weather_cancellations,
       count(dep_delay_min) FILTER (NOT is_cancelled) AS departed_flights,
       avg((dep_delay_min >= 15)::INT) FILTER (NOT is_cancelled) AS late_rate,
       avg(dep_delay_min) FILTER (NOT is_cancelled) AS avg_dep_delay_min,
       sum(weather_delay_min)::BIGINT AS weather_delay_min
FROM fact_flights JOIN flight_weather USING (flight_id) JOIN dim_airport ON airport_key = origin_airport_key
GROUP BY 1, 2
