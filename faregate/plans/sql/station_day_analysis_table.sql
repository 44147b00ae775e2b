-- uses: station_day_weather, station_crimes
SELECT d.station_complex_id, service_date, borough, day_ridership AS total_ridership,
       min_temperature_c, max_temperature_c, max_precipitation_mm,
       count(*) FILTER (occurred_at::DATE = service_date) AS reports,
       count(*) FILTER (occurred_at::DATE < service_date) AS reports_prior_week
FROM station_day_weather d
LEFT JOIN station_crimes c ON c.station_complex_id = d.station_complex_id
                          AND occurred_at::DATE BETWEEN service_date - 7 AND service_date
GROUP BY ALL
