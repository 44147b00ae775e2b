-- uses: located_stations
-- The distance between every two stations, by brute force.
SELECT a.station_complex_id AS a, b.station_complex_id AS b,
       2 * 6371000 * asin(least(1, sqrt(
           sin(radians(a.latitude - b.latitude) / 2) ^ 2 + cos(radians(a.latitude))
           * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ^ 2))) AS distance_m
FROM located_stations a JOIN located_stations b ON a.station_complex_id <> b.station_complex_id
