-- uses: route_performance
WITH RECURSIVE paths (origin_airport, dest_airport, min_legs) USING KEY (origin_airport, dest_airport) AS (
    SELECT origin_airport, dest_airport, 1 FROM route_performance WHERE origin_airport <> dest_airport
    UNION ALL
    SELECT DISTINCT p.origin_airport, r.dest_airport, p.min_legs + 1
    FROM paths p JOIN route_performance r ON r.origin_airport = p.dest_airport
    ANTI JOIN recurring.paths seen ON seen.origin_airport = p.origin_airport AND seen.dest_airport = r.dest_airport
    WHERE p.origin_airport <> r.dest_airport
)
SELECT * FROM paths
