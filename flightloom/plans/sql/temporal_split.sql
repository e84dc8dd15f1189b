-- uses: flight_features
SELECT flight_id, flight_date,
       CASE WHEN flight_date BETWEEN '2024-02-01' AND '2024-05-31' THEN 'train'
            WHEN flight_date BETWEEN '2024-06-01' AND '2024-06-30' THEN 'val'
            WHEN flight_date BETWEEN '2025-01-01' AND '2025-01-31' THEN 'test' END AS split_name,
       is_delayed_dep
FROM flight_features WHERE dep_hour IS NOT NULL AND distance_miles IS NOT NULL AND split_name IS NOT NULL
