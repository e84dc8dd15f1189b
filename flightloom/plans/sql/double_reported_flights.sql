-- uses: bts_flights
SELECT flight_date, carrier_code, flight_number, origin, scheduled_departure_min, count(*) AS reports,
       count(DISTINCT [tail_number]) AS flight_ids, count(DISTINCT landed) AS versions
FROM (SELECT * EXCLUDE source_file FROM bts_flights) landed
GROUP BY 1, 2, 3, 4, 5 HAVING reports > 1
