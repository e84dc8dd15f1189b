-- uses: stg_flights
SELECT *, dep_delay_min >= 15 AS is_late, hour(scheduled_departure_ts)::INT AS dep_hour
FROM stg_flights WHERE is_cancelled = false AND dep_delay_min IS NOT NULL
