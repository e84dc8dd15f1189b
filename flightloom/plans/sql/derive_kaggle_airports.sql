-- uses: kaggle_records
SELECT code AS airport_code, coalesce(airport_name, code || ' Airport') AS airport_name, '' AS city, '' AS state,
       latitude, longitude, coalesce(tz_offset, -6) AS tz_offset, coalesce(hub_weight, 1) AS hub_weight
FROM (SELECT DISTINCT unnest([origin, dest]) AS code FROM kaggle_records WHERE is_parsable)
LEFT JOIN airport_master ON airport_master.airport_code = code
WHERE code IS NOT NULL
