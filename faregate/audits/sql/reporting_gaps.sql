-- uses: station_hour_totals
SELECT station_complex_id, hour_start + INTERVAL 1 HOUR AS gap_start,
       lead(hour_start) OVER (PARTITION BY station_complex_id ORDER BY hour_start) AS gap_end,
       date_diff('hour', gap_start, gap_end)::INT AS silent_hours
FROM station_hour_totals QUALIFY silent_hours >= 24
