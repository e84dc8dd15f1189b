-- uses: fact_flights, dim_airline, dim_airport, dim_date
SELECT f.*, carrier_name, coalesce(carrier_type, 'Unknown') AS carrier_type,
       o.city AS origin_city, o.state AS origin_state, o.region AS origin_region, o.is_major_hub AS origin_is_major_hub,
       d.city AS dest_city, d.state AS dest_state, d.region AS dest_region, d.is_major_hub AS dest_is_major_hub,
       c.* EXCLUDE (date_key, date_day), strftime(flight_date, '%Y-%m') AS flight_month
FROM fact_flights f
LEFT JOIN dim_airline a ON a.airline_key = f.airline_key
JOIN dim_airport o ON o.airport_key = origin_airport_key
JOIN dim_airport d ON d.airport_key = dest_airport_key
JOIN dim_date c ON c.date_key = f.date_key
