-- uses: bts_flights, kaggle_flights
WITH landed AS (
    SELECT *, count(*) OVER (PARTITION BY feed) AS feed_rows
    FROM (SELECT 'bts' AS feed, * FROM bts_flights UNION ALL SELECT 'kaggle', * FROM kaggle_flights)
), codes AS (
    SELECT feed, feed_rows, flight_date, 'airport' AS code_kind, unnest(list_distinct([origin, dest])) AS code FROM landed
    UNION ALL SELECT feed, feed_rows, flight_date, 'carrier', carrier_code FROM landed
), listed AS (
    SELECT 'airport' AS code_kind, airport_code AS code,
           latitude + longitude + tz_offset + hub_weight IS NULL AS is_incomplete
    FROM airport_master
    UNION ALL SELECT 'carrier', carrier_code, is_low_cost::BIGINT + fleet_size + founded_year IS NULL FROM carrier_master
)
SELECT feed, code_kind, code, if(is_incomplete, 'incomplete', 'unlisted') AS gap, count(*) AS flight_rows,
       count(*) / feed_rows AS row_share, min(flight_date) AS first_date, max(flight_date) AS last_date
FROM codes LEFT JOIN listed USING (code_kind, code)
WHERE code <> '' AND is_incomplete IS NOT false GROUP BY 1, 2, 3, 4, feed_rows
