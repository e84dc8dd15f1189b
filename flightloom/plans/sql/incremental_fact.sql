-- uses: flights_by_run
WITH first_run AS (
    FROM flights_by_run WHERE run = 1 AND flight_date > DATE '1900-01-01' - 3
), second_run AS (
    SELECT DISTINCT ON (flight_id) * FROM (
        FROM first_run UNION ALL
        FROM flights_by_run
        WHERE run = 2 AND flight_date > (SELECT coalesce(max(flight_date), DATE '1900-01-01') - 3 FROM first_run)
    ) ORDER BY flight_id, run DESC
)
SELECT DISTINCT ON (flight_id) * EXCLUDE run FROM (
    FROM second_run UNION ALL
    FROM flights_by_run
    WHERE run = 3 AND flight_date > (SELECT coalesce(max(flight_date), DATE '1900-01-01') - 3 FROM second_run)
) ORDER BY flight_id, run DESC
