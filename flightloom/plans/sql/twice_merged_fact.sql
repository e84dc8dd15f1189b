-- uses: flights_by_run
-- The fact after a full build by the second run and a merge by the third.
SELECT DISTINCT ON (flight_id) * EXCLUDE run FROM flights_by_run
WHERE run = 2 OR run = 3 AND flight_date > (
    SELECT coalesce(max(flight_date), DATE '1900-01-01') - 3 FROM flights_by_run WHERE run = 2
)
ORDER BY flight_id, run DESC
