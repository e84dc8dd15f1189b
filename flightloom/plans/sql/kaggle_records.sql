-- The public data set's records, with null for empty fields and whether they can be parsed.
SELECT *,
       coalesce(strftime(try_strptime(fl_date, '%Y-%m-%d'), '%Y-%m-%d') = fl_date AND fl_date >= '0001', false)
       AND list_bool_and([coalesce(regexp_full_match(number, '-?[0-9]{1,9}(\.[0-9]+)?'), true) FOR number IN [
           op_carrier_fl_num, crs_dep_time, dep_delay, arr_delay, cancelled, diverted, distance]]) AS is_parsable
FROM (SELECT nullif(COLUMNS(*), '') FROM kaggle_feed)
