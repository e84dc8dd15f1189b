-- uses: history_forecasts
SELECT DISTINCT ON (1, 2, 3) forecast, split_name, target::INT AS target_recall_pct, score AS threshold,
       flagged / flights AS flagged_share, caught / flagged AS precision_at_t, caught / late_flights AS recall_at_t
FROM (SELECT *, unnest(range(10, 101, 10)) AS target FROM history_forecasts WHERE is_late)
WHERE 100 * caught >= target * late_flights
ORDER BY 1, 2, 3, score DESC
