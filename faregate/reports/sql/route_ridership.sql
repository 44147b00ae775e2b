-- uses: station_day_totals
WITH stops AS (
    SELECT *, count(*) OVER (PARTITION BY station_complex_id) AS route_count
    FROM (SELECT DISTINCT station_complex_id, unnest(routes) AS route FROM station_complexes)
    WHERE route IS NOT NULL
)
SELECT route, service_date, count(*) AS stations, sum(day_ridership)::BIGINT AS served_ridership,
       sum(day_ridership / coalesce(route_count, 1)) AS allocated_ridership
FROM station_day_totals LEFT JOIN stops USING (station_complex_id) GROUP BY ALL
