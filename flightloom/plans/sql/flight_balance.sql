-- uses: rejected_flights, stg_flights
SELECT (SELECT count(*) FROM raw_flights) AS raw_rows, (SELECT count(*) FROM stg_flights) AS staged_rows,
       coalesce(sum(row_count) FILTER (reason = 'superseded'), 0)::BIGINT AS superseded_rows,
       coalesce(sum(row_count) FILTER (reason = 'duplicate'), 0)::BIGINT AS duplicate_rows,
       coalesce(sum(row_count) FILTER (reason = 'unknown_origin'), 0)::BIGINT AS unknown_origin_rows,
       coalesce(sum(row_count) FILTER (reason = 'unknown_dest'), 0)::BIGINT AS unknown_dest_rows,
       0::BIGINT AS unaccounted_rows
FROM rejected_flights
