-- uses: stg_flights, stg_airports
-- The arc follows from the straight chord between the two points on the unit sphere.
WITH points AS (
    SELECT airport_code, cos(radians(latitude)) * cos(radians(longitude)) AS x,
           cos(radians(latitude)) * sin(radians(longitude)) AS y, sin(radians(latitude)) AS z
    FROM stg_airports
)
SELECT origin_airport, dest_airport, flights,
       round(2 * 3958.8 * asin(sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2 + (a.z - b.z) ^ 2) / 2), 1) AS great_circle_miles
FROM (SELECT origin_airport, dest_airport, count(*) AS flights FROM stg_flights GROUP BY 1, 2)
JOIN points a ON a.airport_code = origin_airport JOIN points b ON b.airport_code = dest_airport
