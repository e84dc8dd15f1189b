-- uses: cancellations
SELECT cancellation_reason, n AS cancelled_flights, 100 * n / sum(n) OVER () AS share_pct,
       (row_number() OVER (ORDER BY n DESC, cancellation_reason))::INT AS rank_no
FROM (SELECT cancellation_reason, sum(cancelled_flights)::BIGINT AS n FROM cancellations GROUP BY 1)
