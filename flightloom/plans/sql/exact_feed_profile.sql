WITH counted AS (
    SELECT strftime(flight_date, '%Y-%m') AS period, flight_id, nullif(trim(tail_number, ' '), '') AS tail,
           CASE WHEN origin IS NOT NULL AND dest IS NOT NULL
                THEN [upper(trim(origin, ' ')), upper(trim(dest, ' '))] END AS route
    FROM raw_flights
)
SELECT coalesce(period, '(all)') AS flight_month, count(*) AS row_count, count(DISTINCT flight_id) AS distinct_flights,
       count(DISTINCT tail) AS distinct_tails, count(DISTINCT route) AS distinct_routes
FROM counted GROUP BY ROLLUP (period)
