-- uses: stg_flights
WITH grid AS (
    SELECT *, unnest(['Carrier', 'Weather', 'National Air System', 'Security', 'Unknown']) AS reason
    FROM (SELECT date_trunc('month', flight_date) AS start, count(*) AS flights FROM stg_flights GROUP BY 1)
), counted AS (
    SELECT start, reason, flights, coalesce(n, 0) AS n FROM grid LEFT JOIN (
        SELECT date_trunc('month', flight_date) AS start, coalesce(cancellation_reason, 'Unknown') AS reason,
               count(*) AS n
        FROM stg_flights WHERE is_cancelled GROUP BY 1, 2
    ) USING (start, reason)
)
SELECT strftime(a.start, '%Y-%m') AS flight_month, a.reason AS cancellation_reason, a.flights AS month_flights,
       a.n AS cancelled_flights, 100 * a.n / a.flights AS cancellation_pct,
       b.n AS prior_year_cancelled, 100 * b.n / b.flights AS prior_year_pct
FROM counted a LEFT JOIN counted b ON b.reason = a.reason AND b.start = a.start - INTERVAL 12 MONTH
