WITH loads AS (
    SELECT DISTINCT ON (1, loaded_at)
           upper(trim(c.carrier_code, ' ')) AS carrier_code, trim(carrier_name, ' ') AS carrier_name,
           is_low_cost, fleet_size, founded_year, loaded_at AS valid_from
    FROM carrier_loads c ORDER BY 1, loaded_at, c.carrier_code
), changes AS (
    SELECT * FROM loads
    WINDOW w AS (PARTITION BY carrier_code ORDER BY valid_from)
    QUALIFY row_number() OVER w = 1
         OR carrier_name IS DISTINCT FROM lag(carrier_name) OVER w
         OR is_low_cost IS DISTINCT FROM lag(is_low_cost) OVER w
         OR fleet_size IS DISTINCT FROM lag(fleet_size) OVER w
)
SELECT *, lead(valid_from) OVER (PARTITION BY carrier_code ORDER BY valid_from) AS valid_to FROM changes
