-- uses: publish_hourly_table
SELECT hour_start, h.station_complex_id, payment_method, total_ridership,
       s.station_complex_id IS NOT NULL AS listed, station_complex, borough, latitude, longitude
FROM publish_hourly_table h LEFT JOIN station_complexes s ON h.station_complex_id = s.station_complex_id
