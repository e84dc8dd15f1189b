-- uses: publications
-- Every publication in the shape of the fact.
SELECT flight_id, strftime(flight_date, '%Y%m%d')::INT AS date_key, md5(origin_airport) AS origin_airport_key,
       md5(dest_airport) AS dest_airport_key, md5(carrier_code) AS airline_key, flight_date, carrier_code,
       flight_number, tail_number, origin_airport, dest_airport, scheduled_departure_ts, distance_miles,
       scheduled_air_time_min, dep_delay_min, arr_delay_min, is_cancelled, cancellation_code, cancellation_reason,
       is_diverted, is_delayed, is_on_time, delay_bucket,
       coalesce(COLUMNS('^(carrier|weather|nas|security|late_aircraft)_delay_min$'), 0),
       loaded_at, replaced_at, is_valid
FROM publications
