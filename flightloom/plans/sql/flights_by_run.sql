-- uses: fact_versions
-- The fact rows that each of three runs would build in full from the loads that it sees.
SELECT * EXCLUDE (loaded_at, replaced_at, is_valid, run_time) FROM (
    SELECT *, unnest([1, 2, 3]) AS run, unnest(['2024-12-01', '2025-01-16', 'infinity']::TIMESTAMP[]) AS run_time
    FROM fact_versions
) WHERE is_valid AND loaded_at < run_time AND (replaced_at IS NULL OR replaced_at >= run_time)
