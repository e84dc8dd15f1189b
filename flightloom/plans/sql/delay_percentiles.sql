-- uses: stg_flights
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY group_type, group_code ORDER BY delay) AS place,
           count(*) OVER (PARTITION BY group_type, group_code) AS n
    FROM (
        SELECT unnest(['carrier', 'origin', 'all']) AS group_type,
               unnest([carrier_code, origin_airport, '(all)']) AS group_code, arr_delay_min AS delay
        FROM stg_flights WHERE NOT is_cancelled AND arr_delay_min IS NOT NULL
    ) WHERE group_code IS NOT NULL
)
SELECT group_type, group_code, count(*) AS flights,
       min(delay) FILTER (100 * place >= 50 * n) AS p50, min(delay) FILTER (100 * place >= 90 * n) AS p90,
       min(delay) FILTER (100 * place >= 95 * n) AS p95, min(delay) FILTER (100 * place >= 99 * n) AS p99
FROM placed GROUP BY 1, 2
