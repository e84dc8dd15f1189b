-- uses: daily_cause_series
SELECT cause, n AS total_minutes, coalesce(100 * n / nullif(sum(n) OVER (), 0), 0) AS share_pct
FROM (
    SELECT cause, coalesce(sum(total_minutes), 0)::BIGINT AS n
    FROM (SELECT unnest(['Carrier', 'Weather', 'NAS', 'Late aircraft']) AS cause)
    LEFT JOIN daily_cause_series USING (cause) GROUP BY 1
)
