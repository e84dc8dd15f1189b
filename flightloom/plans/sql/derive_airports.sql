-- uses: bts_records
WITH seen AS (
    SELECT code, min(place) AS place, min(region) AS region FROM (
        SELECT unnest([origin, dest]) AS code, unnest([origincityname, destcityname]) AS place,
               unnest([originstate, deststate]) AS region
        FROM bts_records WHERE is_parsable
    ) WHERE code IS NOT NULL GROUP BY 1
)
SELECT code AS airport_code, coalesce(airport_name, code || ' Airport') AS airport_name,
       coalesce(nullif(split(place, ',')[1], ''), code) AS city, coalesce(region, '') AS state, latitude, longitude,
       coalesce(tz_offset, -6) AS tz_offset, coalesce(hub_weight, 1) AS hub_weight
FROM seen LEFT JOIN airport_master ON airport_master.airport_code = code
