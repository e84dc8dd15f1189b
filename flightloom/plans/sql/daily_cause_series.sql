-- uses: delay_trends
SELECT date_day, unnest(['Carrier', 'Weather', 'NAS', 'Late aircraft']) AS cause,
       unnest([total_carrier_delay_min, total_weather_delay_min, total_nas_delay_min,
               total_late_aircraft_delay_min]) AS total_minutes
FROM delay_trends
