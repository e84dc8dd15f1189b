-- uses: bts_records
-- The regulator's records as raw flights, without the hashed id. A double cast to INT takes halves to even.
SELECT flightdate::DATE AS flight_date, reporting_airline AS carrier_code,
       flight_number_reporting_airline::DOUBLE::INT AS flight_number, nullif(trim(tail_number, ' '), '') AS tail_number,
       origin, dest, crsdeptime::DOUBLE::INT - 40 * (crsdeptime::DOUBLE::INT // 100) AS scheduled_departure_min,
       distance::DOUBLE AS distance_miles, crselapsedtime::DOUBLE::INT AS scheduled_air_time_min,
       depdelay::DOUBLE::INT AS dep_delay_min, arrdelay::DOUBLE::INT AS arr_delay_min,
       cancelled::DOUBLE::INT AS cancelled, coalesce(trim(cancellationcode, ' '), '') AS cancellation_code,
       diverted::DOUBLE::INT AS diverted, coalesce(carrierdelay, '0')::DOUBLE::INT AS carrier_delay_min,
       coalesce(weatherdelay, '0')::DOUBLE::INT AS weather_delay_min,
       coalesce(nasdelay, '0')::DOUBLE::INT AS nas_delay_min,
       coalesce(securitydelay, '0')::DOUBLE::INT AS security_delay_min,
       coalesce(lateaircraftdelay, '0')::DOUBLE::INT AS late_aircraft_delay_min,
       'bts/' || split(file_path, '/')[-1] AS source_file
FROM bts_records WHERE is_parsable
