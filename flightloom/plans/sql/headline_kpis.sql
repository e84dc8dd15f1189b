-- uses: operational_kpis
WITH carriers AS (
    SELECT total_flights AS n, cancelled_flights AS cancelled,
           greatest(0, total_flights - cancelled_flights - diverted_flights) AS done,
           coalesce(on_time_pct, 0) AS pct, coalesce(avg_arr_delay_min, 0) AS delay
    FROM operational_kpis
)
SELECT coalesce(sum(n), 0)::BIGINT AS total_flights, coalesce(sum(cancelled), 0)::BIGINT AS cancelled_flights,
       coalesce(100 * sum(cancelled) / sum(n), 0) AS cancellation_pct,
       coalesce(sum(pct * n) / sum(n), 0) AS on_time_pct_by_total,
       coalesce(sum(delay * n) / sum(n), 0) AS avg_arr_delay_by_total,
       coalesce(sum(pct * done) / nullif(sum(done), 0), 0) AS on_time_pct_by_completed,
       coalesce(sum(delay * done) / nullif(sum(done), 0), 0) AS avg_arr_delay_by_completed
FROM carriers
