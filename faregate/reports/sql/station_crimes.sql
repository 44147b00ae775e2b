-- uses: crime_nearest_station
-- Each report that belongs to a station, once.
SELECT DISTINCT report_id, station_complex_id, occurred_at, reported_at, severity
FROM crime_reports JOIN crime_nearest_station USING (report_id) WHERE station_complex_id IS NOT NULL
