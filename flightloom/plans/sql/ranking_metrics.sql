-- uses: history_forecasts
-- The AUC follows from the sum of the late flights' ranks, tied flights sharing their mean rank.
SELECT forecast, split_name, flights, late_flights,
       round(((sum(mean_rank) FILTER (is_late) - late_flights * (late_flights + 1) / 2)
              / nullif(late_flights * (flights - late_flights), 0))::DECIMAL(30, 13), 4)::DOUBLE AS auc,
       round((avg(caught / flagged) FILTER (is_late))::DECIMAL(30, 12), 4)::DOUBLE AS avg_precision
FROM (
    SELECT *, flights - flagged + (count(*) OVER (PARTITION BY forecast, split_name, score) + 1) / 2 AS mean_rank
    FROM history_forecasts
) GROUP BY 1, 2, 3, 4
