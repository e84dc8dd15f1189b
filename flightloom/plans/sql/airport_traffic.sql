-- uses: stg_flights, dim_airport
WITH leaving AS (
    SELECT origin_airport AS code, count(*) AS n,
           count(*) FILTER (is_on_time) / nullif(count(*) - count(*) FILTER (is_cancelled), 0) AS rate
    FROM stg_flights GROUP BY 1
), arriving AS (
    SELECT dest_airport AS code, count(*) AS n,
           count(*) FILTER (is_on_time) / nullif(count(*) - count(*) FILTER (is_cancelled), 0) AS rate
    FROM stg_flights GROUP BY 1
)
SELECT airport_code, region, is_major_hub, latitude, longitude,
       coalesce(leaving.n, 0) AS flights_from, coalesce(arriving.n, 0) AS flights_to,
       leaving.rate AS on_time_rate_from, arriving.rate AS on_time_rate_to
FROM dim_airport LEFT JOIN leaving ON leaving.code = airport_code LEFT JOIN arriving ON arriving.code = airport_code
