SELECT weather_date, upper(trim(airport_code, ' ')) AS airport_code, loaded_at,
       CASE WHEN temperature_f < 34 AND precipitation_in > 0.05 THEN 'Snow'
            WHEN precipitation_in > 0.30 AND temperature_f > 55 THEN 'Thunderstorm'
            WHEN precipitation_in > 0.05 THEN 'Rain'
            WHEN wind_speed_mph > 18 THEN 'Cloudy'
            ELSE trim(conditions, ' ') END AS derived_conditions,
       (derived_conditions IN ('Snow', 'Thunderstorm') OR wind_speed_mph > 28 OR visibility_mi < 1.5) IS TRUE
           AS derived_severe
FROM raw_weather
