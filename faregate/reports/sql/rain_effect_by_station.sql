-- uses: station_day_weather
SELECT station_complex_id, if(isodow(service_date) > 5, 'weekend', 'weekday') AS day_type,
       (count(*) FILTER (max_precipitation_mm >= 1))::INT AS wet_days,
       (count(*) FILTER (max_precipitation_mm = 0))::INT AS dry_days,
       avg(day_ridership) FILTER (max_precipitation_mm >= 1) AS wet_mean,
       avg(day_ridership) FILTER (max_precipitation_mm = 0) AS dry_mean,
       wet_mean / dry_mean AS wet_ratio
FROM station_day_weather GROUP BY station_complex_id, day_type HAVING wet_days + dry_days > 0
