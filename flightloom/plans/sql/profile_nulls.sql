-- uses: bts_records
WITH filled AS (
    SELECT count(*) AS records,
           count(COLUMNS(['flightdate', 'reporting_airline', 'tail_number', 'origin', 'dest', 'depdelay', 'arrdelay',
                          'cancelled', 'cancellationcode', 'distance', 'carrierdelay', 'weatherdelay', 'nasdelay',
                          'securitydelay', 'lateaircraftdelay']))
    FROM bts_records WHERE is_parsable
)
SELECT column_name, records - n AS null_rows,
       round((100 * null_rows / greatest(records, 1))::DECIMAL(30, 11), 2)::DOUBLE AS null_pct
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE records) INTO NAME column_name VALUE n)
