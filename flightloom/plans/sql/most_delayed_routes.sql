-- uses: route_performance
SELECT origin_airport, dest_airport, route, total_flights, on_time_pct, avg_arr_delay_min, cancellation_pct,
       (row_number() OVER (ORDER BY avg_arr_delay_min DESC, total_flights DESC, origin_airport, dest_airport))::INT
           AS rank_no
FROM route_performance WHERE total_flights >= 100 AND avg_arr_delay_min IS NOT NULL
QUALIFY rank_no <= 25
