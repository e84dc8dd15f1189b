-- uses: departures
WITH days AS (
    SELECT carrier_code, flight_date, count(*) AS day_flights, count(*) FILTER (is_late) AS day_late
    FROM departures WHERE carrier_code IS NOT NULL GROUP BY 1, 2
)
SELECT d.*, coalesce(sum(e.day_flights), 0)::BIGINT AS carrier_flights_30d,
       coalesce(sum(e.day_late), 0)::BIGINT AS carrier_late_30d,
       carrier_late_30d / greatest(carrier_flights_30d, 1) AS carrier_delay_rate_30d
FROM days d LEFT JOIN days e ON e.carrier_code = d.carrier_code AND d.flight_date - e.flight_date BETWEEN 1 AND 30
GROUP BY 1, 2, 3, 4
