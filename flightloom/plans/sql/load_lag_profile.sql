-- uses: publications
WITH lags AS (
    SELECT (loaded_at::DATE - flight_date)::INT AS lag_days, count(*) AS flights,
           count(*) FILTER (flight_id IN (SELECT flight_id FROM publications WHERE replaced_at IS NOT NULL))
               AS corrected_flights
    FROM publications WHERE replaced_at IS NULL GROUP BY 1
)
SELECT *, sum(flights) OVER (ORDER BY lag_days) / sum(flights) OVER () AS settled_share FROM lags
