-- uses: station_day_totals
-- Each station day with its borough and that borough's weather.
WITH weather AS (
    SELECT borough, observed_at::DATE AS service_date,
           min(temperature_c) FILTER (isfinite(temperature_c)) AS min_temperature_c,
           max(temperature_c) FILTER (isfinite(temperature_c)) AS max_temperature_c,
           max(precipitation_mm) FILTER (isfinite(precipitation_mm)) AS max_precipitation_mm
    FROM weather_observations GROUP BY ALL
)
SELECT * FROM station_day_totals
LEFT JOIN (SELECT station_complex_id, borough FROM station_complexes) USING (station_complex_id)
LEFT JOIN weather USING (borough, service_date)
