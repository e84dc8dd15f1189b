WITH known AS (SELECT upper(trim(airport_code, ' ')) FROM raw_airports),
flights AS (SELECT *, count(*) OVER (PARTITION BY flight_id) AS copies, origin IN (FROM known) AS origin_known,
                   dest IN (FROM known) AS dest_known FROM raw_flights),
airports AS (SELECT *, count(*) OVER (PARTITION BY airport_code) AS copies FROM raw_airports),
carriers AS (SELECT *, count(*) OVER (PARTITION BY carrier_code) AS copies FROM raw_carriers),
-- Each check is its name, column, severity, the percentage of rows that must pass, and its offenders.
checks (table_name, n, c) AS (
    SELECT 'raw_flights', count(*), unnest([
        ('not_null', 'flight_id', 'critical', 100, count(*) - count(flight_id)),
        ('not_null', 'flight_date', 'critical', 100, count(*) - count(flight_date)),
        ('not_null', 'carrier_code', 'critical', 100, count(*) - count(carrier_code)),
        ('not_null', 'tail_number', 'warn', 99, count(*) - count(tail_number)),
        ('unique', 'flight_id', 'critical', 100, count(*) FILTER (copies > 1)),
        ('in_set', 'origin', 'critical', 100, count(origin) FILTER (NOT origin_known)),
        ('in_set', 'dest', 'critical', 100, count(dest) FILTER (NOT dest_known)),
        ('in_set', 'cancelled', 'critical', 100, count(*) FILTER (cancelled NOT IN (0, 1))),
        ('in_set', 'cancellation_code', 'warn', 100, count(*) FILTER (cancellation_code NOT IN ('A', 'B', 'C', 'D'))),
        ('between', 'dep_delay_min', 'critical', 100, count(*) FILTER (dep_delay_min NOT BETWEEN -120 AND 1800)),
        ('between', 'arr_delay_min', 'warn', 100, count(*) FILTER (arr_delay_min NOT BETWEEN -120 AND 1800)),
        ('row_count', '(table)', 'warn', 100, NULL)]) FROM flights
    UNION ALL SELECT 'raw_airports', count(*), unnest([
        ('not_null', 'airport_code', 'critical', 100, count(*) - count(airport_code)),
        ('unique', 'airport_code', 'critical', 100, count(*) FILTER (copies > 1)),
        ('length', 'airport_code', 'critical', 100, count(*) FILTER (length(airport_code) <> 3)),
        ('between', 'latitude', 'critical', 100, count(*) FILTER (abs(latitude) > 90)),
        ('between', 'longitude', 'critical', 100, count(*) FILTER (abs(longitude) > 180))]) FROM airports
    UNION ALL SELECT 'raw_carriers', count(*), unnest([
        ('not_null', 'carrier_code', 'critical', 100, count(*) - count(carrier_code)),
        ('not_null', 'carrier_name', 'critical', 100, count(*) - count(carrier_name)),
        ('unique', 'carrier_code', 'critical', 100, count(*) FILTER (copies > 1))]) FROM carriers
    UNION ALL SELECT 'raw_weather', count(*), unnest([
        ('not_null', 'weather_date', 'critical', 100, count(*) - count(weather_date)),
        ('not_null', 'airport_code', 'critical', 100, count(*) - count(airport_code)),
        ('not_null', 'precipitation_in', 'warn', 95, count(*) - count(precipitation_in)),
        ('between', 'temperature_f', 'warn', 100, count(*) FILTER (temperature_f NOT BETWEEN -40 AND 130)),
        ('in_set', 'is_severe', 'critical', 100, count(*) FILTER (is_severe NOT IN (0, 1)))]) FROM raw_weather
)
SELECT table_name, c[1] AS check_name, c[2] AS column_name, c[3] AS severity,
       if(c[1] = 'row_count', n BETWEEN 1000 AND 5000000, 100 * (n - c[5]) >= c[4] * n) AS success,
       c[5] AS unexpected_count, if(c[1] = 'row_count', NULL, n) AS element_count
FROM checks WHERE n > 0
