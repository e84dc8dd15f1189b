-- uses: history_forecasts, best_f1_threshold
SELECT forecast, split_name, flights,
       round(COLUMNS(['threshold', 'precision_at_t', 'recall_at_t', 'brier', 'base_rate'])::DECIMAL(30, 12), 4)::DOUBLE
FROM (
    SELECT forecast, split_name, flights, threshold,
           coalesce(avg(is_late::INT) FILTER (score >= threshold), 0) AS precision_at_t,
           coalesce(avg((score >= threshold)::INT) FILTER (is_late), 0) AS recall_at_t,
           avg((score - is_late::INT) ^ 2) AS brier, avg(is_late::INT) AS base_rate
    FROM history_forecasts JOIN best_f1_threshold USING (forecast) GROUP BY 1, 2, 3, 4
)
