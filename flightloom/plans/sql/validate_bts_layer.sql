-- uses: bts_flights, derive_airports, derive_carriers
WITH flights AS (
    SELECT *, count(*) OVER (PARTITION BY flight_date, carrier_code, flight_number, origin, scheduled_departure_min)
           AS copies
    FROM bts_flights
),
-- Each check is its name, column, severity, the rows per thousand that must pass, its offenders and its judged rows.
checks (table_name, n, c) AS (
    SELECT 'raw_flights', count(*), unnest([
        ('not_null', 'flight_id', 'critical', 1000, 0, count(*)),
        ('not_null', 'flight_date', 'critical', 1000, count(*) - count(flight_date), count(*)),
        ('not_null', 'carrier_code', 'critical', 1000, count(*) - count(carrier_code), count(*)),
        ('compound_unique', '(table)', 'warn', 999, count(*) FILTER (copies > 1), count(*)),
        ('regex', 'origin', 'critical', 1000, count(*) FILTER (origin NOT SIMILAR TO '[A-Z0-9]{3}'), count(*)),
        ('regex', 'dest', 'critical', 1000, count(*) FILTER (dest NOT SIMILAR TO '[A-Z0-9]{3}'), count(*)),
        ('in_set', 'cancelled', 'critical', 1000, count(*) FILTER (cancelled NOT IN (0, 1)), count(*)),
        ('null_where', 'dep_delay_min', 'warn', 900, count(dep_delay_min) FILTER (cancelled = 1),
         count(*) FILTER (cancelled = 1)),
        ('between', 'dep_delay_min', 'warn', 1000, count(*) FILTER (dep_delay_min NOT BETWEEN -60 AND 2000), count(*)),
        ('between', 'arr_delay_min', 'warn', 1000, count(*) FILTER (arr_delay_min NOT BETWEEN -90 AND 2200), count(*)),
        ('between', 'distance_miles', 'critical', 1000, count(*) FILTER (distance_miles NOT BETWEEN 10 AND 6000),
            count(*)),
        ('row_count', '(table)', 'warn', 1000, NULL, NULL)]) FROM flights
    UNION ALL SELECT 'raw_airports', count(*), unnest([
        ('not_null', 'airport_code', 'critical', 1000, count(*) - count(airport_code), count(*)),
        ('unique', 'airport_code', 'critical', 1000, count(*) - count(DISTINCT airport_code), count(*)),
        ('length', 'airport_code', 'critical', 1000, count(*) FILTER (length(airport_code) <> 3), count(*))])
    FROM derive_airports
    UNION ALL SELECT 'raw_carriers', count(*), unnest([
        ('not_null', 'carrier_code', 'critical', 1000, count(*) - count(carrier_code), count(*)),
        ('not_null', 'carrier_name', 'critical', 1000, count(*) - count(carrier_name), count(*)),
        ('unique', 'carrier_code', 'critical', 1000, count(*) - count(DISTINCT carrier_code), count(*))])
    FROM derive_carriers
)
SELECT table_name, c[1] AS check_name, c[2] AS column_name, c[3] AS severity,
       if(c[1] = 'row_count', n BETWEEN 100000 AND 50000000, 1000 * (c[6] - c[5]) >= c[4] * c[6]) AS success,
       c[5] AS unexpected_count, c[6] AS element_count
FROM checks WHERE n > 0
