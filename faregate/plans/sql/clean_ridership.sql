-- uses: valid_raw_lines
SELECT DISTINCT "timestamp", station_complex_id, payment_method, fare_class_category, ridership
FROM valid_raw_lines
