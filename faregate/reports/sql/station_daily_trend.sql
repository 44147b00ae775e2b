-- uses: station_day_totals
SELECT d.station_complex_id, d.service_date, d.day_ridership,
       (sum(e.day_ridership) FILTER (e.service_date > d.service_date - 7))::BIGINT AS last_7_days,
       max(e.day_ridership) FILTER (e.service_date = d.service_date - 7) AS week_ago,
       d.day_ridership / week_ago AS week_ratio, sum(e.day_ridership)::BIGINT AS year_to_date
FROM station_day_totals d JOIN station_day_totals e
  ON e.station_complex_id = d.station_complex_id AND e.service_date <= d.service_date
GROUP BY d.station_complex_id, d.service_date, d.day_ridership
