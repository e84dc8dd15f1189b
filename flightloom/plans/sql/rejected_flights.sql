WITH known AS (SELECT upper(trim(airport_code, ' ')) FROM raw_airports), judged AS (
    SELECT flight_id, loaded_at,
           CASE WHEN loaded_at < max(loaded_at) OVER (PARTITION BY flight_id) THEN 'superseded'
                WHEN row_number() OVER (PARTITION BY flight_id, loaded_at) > 1 THEN 'duplicate'
                WHEN (upper(trim(origin, ' ')) IN (FROM known)) IS NOT TRUE THEN 'unknown_origin'
                WHEN (upper(trim(dest, ' ')) IN (FROM known)) IS NOT TRUE THEN 'unknown_dest' END AS reason
    FROM raw_flights
)
SELECT *, count(*) AS row_count FROM judged WHERE reason IS NOT NULL GROUP BY 1, 2, 3
