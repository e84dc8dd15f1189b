-- uses: stg_flights, dim_airline
SELECT carrier_code, carrier_name,
       count(*) FILTER (cancellation_code = 'A') AS reason_carrier,
       count(*) FILTER (cancellation_code = 'B') AS reason_weather,
       count(*) FILTER (cancellation_code = 'C') AS reason_nas,
       count(*) FILTER (cancellation_code = 'D') AS reason_security,
       count(*) FILTER (cancellation_reason IS NULL) AS reason_unknown
FROM stg_flights JOIN dim_airline USING (carrier_code) WHERE is_cancelled GROUP BY 1, 2
