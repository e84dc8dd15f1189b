-- uses: flights_by_run
WITH days AS (
    SELECT run, flight_date, count(*) AS total_flights,
           count(*) FILTER (greatest(dep_delay_min, arr_delay_min) >= 15) AS delayed_flights,
           delayed_flights / total_flights AS delay_rate, avg(dep_delay_min::BIGINT + arr_delay_min) AS avg_delay_min
    FROM flights_by_run GROUP BY 1, 2
)
SELECT DISTINCT ON (flight_date) * EXCLUDE run FROM days d
WHERE (flight_date >= (SELECT max(flight_date) - 3 FROM days earlier WHERE earlier.run < d.run)) IS NOT FALSE
ORDER BY flight_date, run DESC
