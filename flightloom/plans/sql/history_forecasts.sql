-- uses: flight_features, temporal_split
-- Each held-out flight under both forecasts, with what predicting 'late' from its score on would give.
SELECT *, count(*) OVER down_to_here AS flagged, count(*) FILTER (is_late) OVER down_to_here AS caught,
       count(*) OVER whole AS flights, count(*) FILTER (is_late) OVER whole AS late_flights
FROM (
    SELECT flight_id, split_name, s.is_delayed_dep AS is_late, unnest(['route', 'carrier']) AS forecast,
           unnest([route_delay_rate_30d, carrier_delay_rate_30d]) AS score
    FROM temporal_split s JOIN flight_features USING (flight_id) WHERE split_name <> 'train'
)
WINDOW whole AS (PARTITION BY forecast, split_name),
       down_to_here AS (PARTITION BY forecast, split_name ORDER BY score DESC)
