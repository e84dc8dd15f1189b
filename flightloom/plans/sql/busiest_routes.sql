-- uses: route_performance
SELECT origin_airport, dest_airport, route, total_flights, on_time_pct, avg_arr_delay_min, cancellation_pct,
       CASE WHEN cancellation_pct < 1 THEN 'under_1' WHEN cancellation_pct < 2 THEN 'under_2'
            WHEN cancellation_pct < 4 THEN 'under_4' ELSE '4_or_more' END AS cancellation_band,
       (row_number() OVER (ORDER BY total_flights DESC, origin_airport, dest_airport))::INT AS rank_no
FROM route_performance WHERE total_flights >= 100
QUALIFY rank_no <= 500
