-- uses: operational_kpis
SELECT carrier_code, carrier_name, total_flights, on_time_pct,
       (row_number() OVER (ORDER BY on_time_pct DESC NULLS LAST, carrier_code))::INT AS rank_no
FROM operational_kpis
