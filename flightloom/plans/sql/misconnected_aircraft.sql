-- uses: stg_flights
SELECT flight_id, tail_number, flight_date, carrier_code, origin_airport, lag(flight_id) OVER w AS previous_flight_id,
       lag(dest_airport) OVER w AS previous_dest_airport,
       CASE WHEN lag(scheduled_departure_min) OVER w = scheduled_departure_min THEN 'same_departure_time'
            WHEN lag(dest_airport) OVER w <> origin_airport THEN 'other_airport'
            WHEN lag(is_cancelled) OVER w THEN 'after_cancellation'
            WHEN lag(is_diverted) OVER w THEN 'after_diversion' END AS reason
FROM stg_flights WHERE tail_number IS NOT NULL AND scheduled_departure_min IS NOT NULL
WINDOW w AS (PARTITION BY tail_number, flight_date ORDER BY scheduled_departure_min, flight_id)
QUALIFY NOT is_cancelled AND reason IS NOT NULL
