-- uses: stg_flights
SELECT delay_bucket, count(*) AS flights FROM stg_flights GROUP BY 1
