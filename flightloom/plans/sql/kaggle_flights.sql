-- uses: kaggle_records
-- The public data set's records as raw flights, without the hashed id.
SELECT fl_date::DATE AS flight_date, op_carrier AS carrier_code, op_carrier_fl_num::DOUBLE::INT AS flight_number,
       NULL::VARCHAR AS tail_number, origin, dest,
       crs_dep_time::DOUBLE::INT - 40 * (crs_dep_time::DOUBLE::INT // 100) AS scheduled_departure_min,
       distance::DOUBLE AS distance_miles, NULL::INT AS scheduled_air_time_min, dep_delay::DOUBLE::INT AS dep_delay_min,
       arr_delay::DOUBLE::INT AS arr_delay_min, cancelled::DOUBLE::INT AS cancelled, '' AS cancellation_code,
       diverted::DOUBLE::INT AS diverted, 0 AS carrier_delay_min, 0 AS weather_delay_min, 0 AS nas_delay_min,
       0 AS security_delay_min, 0 AS late_aircraft_delay_min, 'kaggle/' || split(file_path, '/')[-1] AS source_file
FROM kaggle_records WHERE is_parsable
