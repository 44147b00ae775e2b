-- uses: station_day_totals
-- The dates without records inside each station's series.
SELECT station_complex_id,
       unnest(generate_series(min(service_date), max(service_date), INTERVAL 1 DAY))::DATE AS service_date
FROM station_day_totals GROUP BY station_complex_id
EXCEPT
SELECT station_complex_id, service_date FROM station_day_totals
