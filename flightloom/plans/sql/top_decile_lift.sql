-- uses: history_forecasts
SELECT forecast, split_name, flights, count(*) AS top_flights, count(*) FILTER (is_late) AS top_late,
       round((top_late / top_flights)::DECIMAL(30, 12), 4)::DOUBLE AS top_precision,
       round((top_late / top_flights / greatest(late_flights / flights, 1e-9))::DECIMAL(30, 11), 2)::DOUBLE AS lift
FROM (
    FROM history_forecasts
    QUALIFY row_number() OVER (PARTITION BY forecast, split_name ORDER BY score DESC,
        flight_id) <= greatest(flights // 10, 1)
) GROUP BY forecast, split_name, flights, late_flights
