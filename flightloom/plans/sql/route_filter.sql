-- uses: route_performance
WITH hub AS (SELECT origin_airport FROM route_performance GROUP BY 1 ORDER BY sum(total_flights) DESC, 1 LIMIT 1)
SELECT 'default' AS view_name, * FROM route_performance WHERE total_flights >= 100
UNION ALL SELECT 'from_hub', * FROM route_performance WHERE origin_airport = (FROM hub)
UNION ALL SELECT 'to_hub', * FROM route_performance WHERE dest_airport = (FROM hub)
