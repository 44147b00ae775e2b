-- uses: clean_fare_counts
SELECT CASE grouping("month", borough, station_complex_id)
           WHEN 0 THEN 'station' WHEN 1 THEN 'borough' WHEN 3 THEN 'month' ELSE 'total' END AS level,
       "month", borough, station_complex_id, sum(ridership)::BIGINT AS total_ridership,
       count(DISTINCT station_complex_id) AS stations
FROM (SELECT *, strftime(hour_start, '%Y-%m') AS "month"
      FROM clean_fare_counts LEFT JOIN station_complexes USING (station_complex_id))
GROUP BY ROLLUP ("month", borough, station_complex_id) HAVING count(*) > 0
