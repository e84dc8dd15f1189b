-- uses: fact_flights, dim_date, dim_airport, dim_airline
SELECT * FROM (
    SELECT flight_id, 'date_key' AS key_column, date_key::VARCHAR AS key_value, flight_date::VARCHAR AS natural_value
    FROM fact_flights ANTI JOIN dim_date USING (date_key)
    UNION ALL SELECT flight_id, 'origin_airport_key', origin_airport_key, origin_airport
    FROM fact_flights ANTI JOIN dim_airport ON airport_key = origin_airport_key
    UNION ALL SELECT flight_id, 'dest_airport_key', dest_airport_key, dest_airport
    FROM fact_flights ANTI JOIN dim_airport ON airport_key = dest_airport_key
    UNION ALL SELECT flight_id, 'airline_key', airline_key, carrier_code
    FROM fact_flights ANTI JOIN dim_airline USING (airline_key)
) WHERE key_value IS NOT NULL
