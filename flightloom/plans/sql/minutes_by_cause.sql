-- uses: fact_flight_delays
SELECT delay_cause, sum(delay_minutes)::BIGINT AS total_minutes,
       (row_number() OVER (ORDER BY total_minutes DESC, delay_cause))::INT AS rank_no
FROM fact_flight_delays GROUP BY 1
