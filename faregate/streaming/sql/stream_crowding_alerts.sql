-- uses: station_hour_totals
SELECT station_complex_id, window_start, window_start + INTERVAL 3 HOUR AS window_end,
       sum(riders)::BIGINT AS total_ridership
FROM (SELECT station_complex_id, total_ridership AS riders,
             hour_start - to_hours(unnest([0, 1, 2])) AS window_start
      FROM station_hour_totals)
GROUP BY ALL HAVING sum(riders) >= 2000
