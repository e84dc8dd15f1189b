-- The regulator's records, with null for empty fields and whether they can be parsed.
SELECT *,
       coalesce(strftime(try_strptime(flightdate, '%Y-%m-%d'), '%Y-%m-%d') = flightdate AND flightdate >= '0001', false)
       AND list_bool_and([coalesce(regexp_full_match(number, '-?[0-9]{1,9}(\.[0-9]+)?'), true) FOR number IN [
           flight_number_reporting_airline, crsdeptime, crselapsedtime, depdelay, arrdelay, cancelled, diverted,
           distance, carrierdelay, weatherdelay, nasdelay, securitydelay, lateaircraftdelay]]) AS is_parsable
FROM (SELECT nullif(COLUMNS(*), '') FROM bts_feed)
