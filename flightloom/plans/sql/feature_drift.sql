-- uses: flight_features, temporal_split
WITH numbers AS (
    SELECT split_name, COLUMNS(['dep_hour', 'route_delay_rate_30d', 'carrier_delay_rate_30d', 'distance_miles',
                                'scheduled_departures_hour', 'route_flights_30d', 'day_of_week'])::DOUBLE
    FROM flight_features JOIN temporal_split USING (flight_id)
), moments AS (
    SELECT split_name, feature, avg(number) AS mean, stddev_pop(number) AS spread
    FROM (UNPIVOT numbers ON COLUMNS(* EXCLUDE split_name) INTO NAME feature VALUE number) GROUP BY 1, 2
)
SELECT held_out.*, train.mean AS train_mean, train.spread AS train_spread,
       (held_out.mean - train.mean) / nullif(train.spread, 0) AS mean_shift
FROM moments held_out LEFT JOIN moments train ON train.feature = held_out.feature AND train.split_name = 'train'
WHERE held_out.split_name <> 'train'
