-- uses: flight_features, best_f1_threshold
SELECT flight_date, threshold, count(*) AS flights, count(*) FILTER (route_delay_rate_30d >= threshold)
       AS high_risk_flights,
       high_risk_flights / flights AS high_risk_share, 2 * high_risk_flights > flights AS is_alert
FROM (
    SELECT *, (SELECT round(threshold::DECIMAL(30, 13), 4)::DOUBLE FROM best_f1_threshold WHERE forecast = 'route')
           AS threshold
    FROM flight_features
) WHERE threshold IS NOT NULL GROUP BY 1, 2
