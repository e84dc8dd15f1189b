-- uses: carrier_lookup
SELECT DISTINCT request_id, reason IS NULL AS is_valid, reason FROM (
    SELECT request_id,
           CASE WHEN coalesce(length(carrier_code), 0) NOT IN (2, 3) THEN 'bad_carrier'
                WHEN length(origin) IS DISTINCT FROM 3 THEN 'bad_origin'
                WHEN length(dest) IS DISTINCT FROM 3 THEN 'bad_dest'
                WHEN (strftime(try_strptime(flight_date, '%Y-%m-%d'), '%Y-%m-%d') = flight_date
                      AND flight_date >= '0001') IS NOT TRUE THEN 'bad_date'
                WHEN coalesce(dep_hour, -1) NOT BETWEEN 0 AND 23 THEN 'bad_hour'
                WHEN upper(carrier_code) NOT IN (SELECT carrier_code FROM carrier_lookup) THEN 'unknown_carrier'
           END AS reason
    FROM risk_requests
)
