-- uses: history_forecasts
SELECT DISTINCT ON (forecast) forecast, score AS threshold, 2 * caught / (flagged + late_flights) AS f1,
       caught AS true_positives, flagged AS predicted_late, late_flights AS actual_late
FROM history_forecasts WHERE split_name = 'val' ORDER BY forecast, f1 DESC, threshold
