-- uses: stg_flights
WITH RECURSIVE legs AS (
    SELECT flight_id, late_aircraft_delay_min, origin_airport, arr_delay_min,
           CASE WHEN late_aircraft_delay_min > 0 AND lag(arr_delay_min) OVER w > 0
                 AND lag(dest_airport) OVER w = origin_airport THEN lag(flight_id) OVER w END AS inherits_from
    FROM stg_flights WHERE NOT is_cancelled AND tail_number IS NOT NULL AND scheduled_departure_min IS NOT NULL
    WINDOW w AS (PARTITION BY tail_number, flight_date ORDER BY scheduled_departure_min, flight_id)
), traced AS (
    SELECT flight_id, late_aircraft_delay_min, flight_id AS root_flight_id, origin_airport AS root_airport,
           arr_delay_min AS root_arr_delay_min, 0 AS chain_depth
    FROM legs WHERE inherits_from IS NULL
    UNION ALL
    SELECT l.flight_id, l.late_aircraft_delay_min, root_flight_id, root_airport, root_arr_delay_min, chain_depth + 1
    FROM legs l JOIN traced t ON l.inherits_from = t.flight_id
)
SELECT * FROM traced WHERE late_aircraft_delay_min > 0
