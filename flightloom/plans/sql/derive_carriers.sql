-- uses: bts_records
SELECT code AS carrier_code, coalesce(carrier_name, 'Carrier ' || code) AS carrier_name,
       is_low_cost IS TRUE AS is_low_cost, coalesce(fleet_size, 0) AS fleet_size,
       coalesce(founded_year, 0) AS founded_year
FROM (SELECT DISTINCT reporting_airline AS code FROM bts_records WHERE is_parsable AND reporting_airline IS NOT NULL)
LEFT JOIN carrier_master ON carrier_master.carrier_code = code
