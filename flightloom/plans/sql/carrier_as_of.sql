-- uses: stg_flights, carrier_snapshot
SELECT flight_id, flight_date, f.carrier_code, carrier_name, is_low_cost, fleet_size, valid_from
FROM stg_flights f LEFT JOIN carrier_snapshot v
  ON v.carrier_code = f.carrier_code AND valid_from <= flight_date::TIMESTAMP
 AND flight_date::TIMESTAMP < coalesce(valid_to, 'infinity'::TIMESTAMP)
