-- uses: publish_hourly_table
SELECT hour_start, station_complex_id, payment_method, total_ridership FROM publish_hourly_table
