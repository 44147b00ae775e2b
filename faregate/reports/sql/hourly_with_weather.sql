-- uses: station_hour_totals
WITH weather AS (
    SELECT borough, observed_at,
           max(temperature_c) FILTER (isfinite(temperature_c)) AS temperature_c,
           max(precipitation_mm) FILTER (isfinite(precipitation_mm)) AS precipitation_mm,
           max(wind_kmh) FILTER (isfinite(wind_kmh)) AS wind_kmh
    FROM weather_observations GROUP BY ALL
), latest AS (
    SELECT h.*, s.borough,
           if(w.observed_at >= hour_start - INTERVAL 2 HOUR, w.observed_at, NULL) AS observed_at
    FROM station_hour_totals h LEFT JOIN station_complexes s USING (station_complex_id)
    ASOF LEFT JOIN weather w ON w.borough = s.borough AND hour_start + INTERVAL 1 HOUR > w.observed_at
)
SELECT * EXCLUDE (borough) FROM latest LEFT JOIN weather USING (borough, observed_at)
