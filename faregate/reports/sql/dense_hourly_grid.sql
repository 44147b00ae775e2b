-- uses: station_hour_totals
WITH grid AS (
    SELECT station_complex_id,
           unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM station_hour_totals GROUP BY station_complex_id
)
SELECT g.station_complex_id, g.hour_start,
       if(g.hour_start = t.hour_start, t.total_ridership, 0) AS total_ridership,
       date_diff('hour', t.hour_start, g.hour_start)::INT AS hours_since_report
FROM grid g ASOF JOIN station_hour_totals t
  ON g.station_complex_id = t.station_complex_id AND g.hour_start >= t.hour_start
