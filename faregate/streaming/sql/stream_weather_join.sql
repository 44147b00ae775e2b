-- uses: clean_fare_counts
WITH riders AS (
    SELECT borough, hour_start, sum(ridership)::BIGINT AS total_ridership
    FROM clean_fare_counts JOIN station_complexes USING (station_complex_id)
    WHERE borough IS NOT NULL GROUP BY ALL
)
SELECT r.*, count(DISTINCT observed_at)::INT AS observations,
       max(temperature_c) FILTER (isfinite(temperature_c)) AS max_temperature_c,
       max(precipitation_mm) FILTER (isfinite(precipitation_mm)) AS max_precipitation_mm
FROM riders r LEFT JOIN weather_observations w
  ON w.borough = r.borough AND date_trunc('hour', observed_at) = hour_start
GROUP BY ALL
