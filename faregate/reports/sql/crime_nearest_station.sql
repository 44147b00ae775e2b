-- uses: located_reports, located_stations
WITH distances AS (
    SELECT report_id, station_complex_id,
           2 * 6371000 * asin(least(1, sqrt(
               sin(radians(r.latitude - s.latitude) / 2) ^ 2 + cos(radians(r.latitude))
               * cos(radians(s.latitude)) * sin(radians(r.longitude - s.longitude) / 2) ^ 2))) AS distance_m
    FROM located_reports r JOIN located_stations s
      ON s.latitude BETWEEN r.latitude - 0.01 AND r.latitude + 0.01
), nearest AS (
    SELECT * FROM distances WHERE distance_m <= 500
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY distance_m, station_complex_id) = 1
)
SELECT * FROM (SELECT DISTINCT report_id FROM crime_reports) LEFT JOIN nearest USING (report_id)
