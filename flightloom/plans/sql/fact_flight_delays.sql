-- uses: fact_flights
SELECT * FROM (
    SELECT flight_id, date_key, airline_key, origin_airport_key, dest_airport_key,
           unnest(['Carrier', 'Weather', 'NAS', 'Security', 'Late Aircraft']) AS delay_cause,
           unnest([carrier_delay_min, weather_delay_min, nas_delay_min, security_delay_min,
                   late_aircraft_delay_min]) AS delay_minutes
    FROM fact_flights WHERE arr_delay_min >= 15 AND is_cancelled = false
) WHERE delay_minutes > 0
