-- uses: incremental_fact, fact_flights
WITH sides AS (
    SELECT flight_id, a.flight_date AS incremental_date, b.flight_date AS full_date, a.content AS kept,
           b.content AS rebuilt
    FROM (SELECT flight_id, flight_date, to_json(i) AS content FROM incremental_fact i) a
    FULL JOIN (SELECT flight_id, flight_date, to_json(f) AS content FROM fact_flights f) b USING (flight_id)
    WHERE a.content IS DISTINCT FROM b.content
)
SELECT flight_id, CASE WHEN kept IS NULL THEN 'missing' WHEN rebuilt IS NULL THEN 'extra' ELSE 'changed' END
       AS difference,
       incremental_date, full_date,
       if(difference = 'changed',
          array_to_string(list_sort([name FOR name IN json_keys(kept)
                                     IF json_extract(kept, name) IS DISTINCT FROM json_extract(rebuilt, name)]), ','),
          '') AS changed_columns
FROM sides
